WITH {{text_records}},
{{exchange_codes}},
staged AS (
    SELECT r.* EXCLUDE (symbol), 3::BIGINT AS source_id, NULL::BIGINT AS file_id, upper(trim(symbol, ' ')) AS ticker,
           e.exchange_id, row_number() OVER (ORDER BY modified_at, path, line_no) AS turn
    FROM daily_records r JOIN exchange_codes e ON e.code = upper(trim(split_part(short_name, '_', 1), ' '))
    WHERE contains(short_name, '_') AND trim(symbol, ' ') != ''
),
rules AS (SELECT true AS by_exchange, false AS skip_unchanged, false AS keep_open_int),
{{price_merge}}
{{ingested_bars}}
