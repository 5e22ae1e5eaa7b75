WITH {{file_parts}},
{{exchange_codes}},
{{eod_rows}}
SELECT source_id, exchange_id, ticker AS symbol, trade_date, row_id, file_id, open, high, low, close, volume, open_int,
       count(*) OVER bar AS versions, arg_min(close, row_id) OVER bar AS first_close
FROM eod_rows
WHERE ticker != '' AND exchange_id IS NOT NULL
WINDOW bar AS (PARTITION BY source_id, exchange_id, ticker, trade_date)
QUALIFY row_id = max(row_id) OVER bar
