WITH {{text_records}},
{{exchange_codes}},
staged AS (
    SELECT 6::BIGINT AS source_id, path, upper(trim(symbol, ' ')) AS ticker, trim(description, ' ') AS description,
           e.exchange_id, row_number() OVER (ORDER BY modified_at, path, line_no) AS turn
    FROM manual_records JOIN exchange_codes e ON e.code = upper(trim(stem, ' '))
    WHERE trim(symbol, ' ') != ''
),
{{manual_merge}}
SELECT symbol_id, old_symbol_id, source_id, type_id, exchange_id, symbol, name, description, path, action FROM merged
