WITH {{text_records}},
staged AS (
    SELECT *, 8::BIGINT AS source_id, NULL::BIGINT AS file_id, 'BTC' AS ticker, 0::BIGINT AS exchange_id,
           end_ts::DATE AS trade_date, NULL::DECIMAL(38, 8) AS open_int,
           row_number() OVER (ORDER BY end_ts, modified_at, path, line_no) AS turn
    FROM crypto_records WHERE end_ts IS NOT NULL
),
rules AS (SELECT false AS by_exchange, false AS skip_unchanged, true AS keep_open_int),
{{price_merge}}
{{ingested_bars}}
