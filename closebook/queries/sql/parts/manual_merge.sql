{{listings}},
winners AS (SELECT * FROM staged QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY turn DESC) = 1),
updated AS (
    SELECT s.symbol_id, s.symbol_id AS old_symbol_id, s.type_id, s.symbol, s.name, w.*, 'updated' AS action
    FROM listings s JOIN winners w ON w.ticker = s.ticker AND w.description != s.description
    WHERE NOT EXISTS (SELECT 1 FROM data_files f WHERE f.file_id = s.file_id AND f.is_locked)
),
merged AS (
    SELECT *, symbol_id AS old_symbol_id, 'kept' AS action
    FROM symbols WHERE symbol_id NOT IN (SELECT symbol_id FROM updated)
    UNION ALL BY NAME SELECT * FROM updated
    UNION ALL BY NAME
    SELECT greatest(0, (SELECT max(symbol_id) FROM symbols)) + row_number() OVER (ORDER BY ticker) AS symbol_id,
           * EXCLUDE (description), 4 AS type_id, ticker AS symbol, description AS name, 'inserted' AS action
    FROM winners WHERE ticker NOT IN (SELECT ticker FROM listings)
)
