WITH {{file_parts}},
editions AS (
    SELECT upper(trim(parent_folder, ' ')) AS exchange_code, upper(trim(code, ' ')) AS symbol,
           name, s.changed_at, file_id
    FROM stage_symbols s JOIN file_parts USING (file_id)
    WHERE trim(code, ' ') != '' AND name IS NOT NULL AND parent_folder IS NOT NULL
    QUALIFY row_id = max(row_id) OVER (PARTITION BY exchange_code, symbol, s.changed_at)
),
renames AS (
    SELECT * FROM editions
    QUALIFY name IS DISTINCT FROM lag(name) OVER (PARTITION BY exchange_code, symbol ORDER BY changed_at)
)
SELECT exchange_code, symbol, (row_number() OVER listing)::INT AS version, name, changed_at AS valid_from,
       lead(changed_at) OVER listing AS valid_to, file_id
FROM renames
WINDOW listing AS (PARTITION BY exchange_code, symbol ORDER BY changed_at)
