WITH {{merge_targets}},
listed AS (
    SELECT upper(trim(symbol, ' ')) AS ticker, arg_max(source_id, row_id) AS listed_source
    FROM stage_manual WHERE source_id IS NOT NULL GROUP BY 1
),
moved AS (
    SELECT b.* REPLACE (coalesce(c.target_id, b.symbol_id) AS symbol_id), b.symbol_id AS old_symbol_id
    FROM bars b LEFT JOIN chosen c ON c.symbol_id = b.symbol_id
)
SELECT bar_id, b.source_id, old_symbol_id, b.symbol_id, s.exchange_id,
       coalesce(s.source_id, listed_source) AS symbol_source_id,
       b.file_id, trade_date, open, high, low, close, volume, open_int, count(*) OVER same_key AS copies
FROM moved b
LEFT JOIN data_files f ON f.file_id = b.file_id
LEFT JOIN listings s ON s.symbol_id = b.symbol_id
LEFT JOIN listed USING (ticker)
WINDOW same_key AS (PARTITION BY b.source_id, b.symbol_id, trade_date, CASE WHEN b.symbol_id IS NULL THEN bar_id END)
QUALIFY row_number() OVER (same_key ORDER BY coalesce(f.is_locked, false) DESC, bar_id DESC) = 1
