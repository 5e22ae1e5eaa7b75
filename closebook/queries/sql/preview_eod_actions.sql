WITH {{file_parts}},
{{exchange_codes}},
{{eod_rows}},
{{listings}},
staged AS (SELECT *, max(row_id) OVER (PARTITION BY source_id, exchange_id, ticker, trade_date) AS winner FROM eod_rows)
SELECT r.row_id, r.ticker AS symbol, r.exchange_id, CASE
    WHEN r.exchange_id IS NULL OR coalesce(r.ticker, '') = '' THEN 'unmapped'
    WHEN r.row_id < r.winner THEN 'superseded'
    WHEN bool_or(b.bar_id IS NULL) THEN 'inserted'
    WHEN bool_or(NOT f.is_locked AND [b.open, b.high, b.low, b.close, b.volume, b.open_int, b.file_id]
                 IS DISTINCT FROM [r.open, r.high, r.low, r.close, r.volume, r.open_int, r.file_id]) THEN 'updated'
    WHEN bool_or(coalesce(f.is_locked, true)) THEN 'locked'
    ELSE 'unchanged'
END AS action
FROM staged r
LEFT JOIN listings s ON s.ticker = r.ticker AND s.exchange_id = r.exchange_id
LEFT JOIN bars b ON b.symbol_id = s.symbol_id AND b.trade_date = r.trade_date
                AND b.source_id IS NOT DISTINCT FROM r.source_id
LEFT JOIN data_files f ON f.file_id = b.file_id
GROUP BY r.row_id, r.ticker, r.exchange_id, r.winner
