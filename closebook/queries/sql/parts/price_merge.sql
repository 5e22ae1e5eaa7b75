-- Merges "staged" into the bars under the one row of "rules". Of rows for one bar, the highest "turn" wins.
{{listings}},
winners AS (
    SELECT * FROM staged
    QUALIFY row_number() OVER (PARTITION BY source_id, exchange_id, ticker, trade_date ORDER BY turn DESC) = 1
),
known AS (
    SELECT symbol_id, exchange_id, symbol, ticker,
           CASE WHEN (SELECT by_exchange FROM rules) THEN exchange_id ELSE 0 END AS matched_exchange
    FROM listings
),
unseen AS (SELECT ticker, exchange_id FROM winners EXCEPT SELECT ticker, matched_exchange FROM known),
all_symbols AS (
    SELECT * FROM known
    UNION ALL
    SELECT greatest(0, (SELECT max(symbol_id) FROM symbols), (SELECT max(symbol_id) FROM bars))
               + row_number() OVER (ORDER BY ticker, exchange_id),
           exchange_id, ticker, ticker, exchange_id
    FROM unseen
),
incoming AS (
    SELECT s.symbol_id, w.*
    FROM winners w JOIN all_symbols s ON s.ticker = w.ticker AND s.matched_exchange = w.exchange_id
),
updated AS (
    SELECT b.bar_id, b.bar_id AS old_bar_id, 'updated' AS action,
           i.* REPLACE (CASE WHEN (SELECT keep_open_int FROM rules) THEN b.open_int ELSE i.open_int END AS open_int)
    FROM bars b
    JOIN incoming i ON i.source_id IS NOT DISTINCT FROM b.source_id
                   AND i.symbol_id = b.symbol_id AND i.trade_date = b.trade_date
    JOIN data_files f ON f.file_id = b.file_id AND NOT f.is_locked
    WHERE NOT (SELECT skip_unchanged FROM rules)
       OR [b.open, b.high, b.low, b.close, b.volume, b.open_int, b.file_id]
          IS DISTINCT FROM [i.open, i.high, i.low, i.close, i.volume, i.open_int, i.file_id]
),
inserted AS (
    SELECT greatest(0, (SELECT max(bar_id) FROM bars))
               + row_number() OVER (ORDER BY trade_date, symbol_id, source_id NULLS FIRST) AS bar_id,
           'inserted' AS action, i.*
    FROM incoming i
    WHERE NOT EXISTS (
        SELECT 1 FROM bars b
        WHERE b.source_id IS NOT DISTINCT FROM i.source_id AND b.symbol_id = i.symbol_id AND b.trade_date = i.trade_date
    )
),
merged AS (
    SELECT b.* EXCLUDE (exchange_id, ticker), s.exchange_id, s.symbol, s.ticker
    FROM (
        SELECT *, bar_id AS old_bar_id, 'kept' AS action FROM bars WHERE bar_id NOT IN (SELECT bar_id FROM updated)
        UNION ALL BY NAME SELECT * FROM updated
        UNION ALL BY NAME SELECT * FROM inserted
    ) b
    LEFT JOIN all_symbols s USING (symbol_id)
)
