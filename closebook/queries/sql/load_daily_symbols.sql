WITH {{file_parts}},
{{exchange_codes}},
{{listings}},
winners AS (
    SELECT upper(trim(s.code, ' ')) AS ticker, e.exchange_id, s.name, s.source_id, s.file_id, s.changed_at
    FROM stage_symbols s
    JOIN file_parts f USING (file_id)
    LEFT JOIN exchange_codes e ON e.code = upper(trim(f.parent_folder, ' '))
    WHERE trim(s.code, ' ') != '' AND f.parent_folder IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ticker, e.exchange_id ORDER BY s.row_id DESC) = 1
),
updated AS (
    SELECT s.symbol_id, s.symbol_id AS old_symbol_id, s.type_id, s.symbol, s.description, w.*, 'updated' AS action
    FROM listings s JOIN winners w ON w.ticker = s.ticker AND w.exchange_id IS NOT DISTINCT FROM s.exchange_id
    WHERE w.name IS NOT NULL AND w.name IS DISTINCT FROM s.name
),
merged AS (
    SELECT *, symbol_id AS old_symbol_id, 'kept' AS action
    FROM symbols WHERE symbol_id NOT IN (SELECT symbol_id FROM updated)
    UNION ALL BY NAME SELECT * FROM updated
    UNION ALL BY NAME
    SELECT greatest(0, (SELECT max(symbol_id) FROM symbols))
               + row_number() OVER (ORDER BY ticker, exchange_id NULLS FIRST) AS symbol_id,
           *, 4 AS type_id, ticker AS symbol, 'inserted' AS action
    FROM winners w
    WHERE NOT EXISTS (
        SELECT 1 FROM listings s WHERE s.ticker = w.ticker AND s.exchange_id IS NOT DISTINCT FROM w.exchange_id
    )
)
SELECT symbol_id, old_symbol_id, source_id, type_id, exchange_id, symbol, name, description, file_id, changed_at, action
FROM merged
