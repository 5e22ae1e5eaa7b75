WITH {{text_records}},
staged AS (
    SELECT *, CASE WHEN path ILIKE '%/etfs%/%' THEN 9 ELSE 10 END::BIGINT AS source_id, NULL::BIGINT AS file_id,
           upper(trim(file_token, ' ')) AS ticker, 0::BIGINT AS exchange_id,
           row_number() OVER (ORDER BY modified_at, path, line_no) AS turn
    FROM history_records WHERE trim(file_token, ' ') != ''
),
rules AS (SELECT false AS by_exchange, false AS skip_unchanged, false AS keep_open_int),
{{price_merge}}
{{ingested_bars}}
