WITH {{listings}},
traced AS (
    SELECT s.symbol_id, s.ticker, s.symbol, s.exchange_id, e.code, f.file_name, r.name AS source_name
    FROM listings s
    JOIN exchanges e ON e.exchange_id = s.exchange_id
    JOIN data_files f ON f.file_id = s.file_id
    LEFT JOIN sources r ON r.source_id = s.source_id
)
SELECT u.symbol_id AS unknown_id, k.symbol_id AS known_id, u.source_name AS unknown_source,
       k.source_name AS known_source, u.code AS unknown_exchange, k.code AS known_exchange,
       u.symbol AS unknown_symbol, k.symbol AS known_symbol, u.file_name AS unknown_file, k.file_name AS known_file
FROM traced u JOIN traced k USING (ticker)
WHERE u.exchange_id = 0 AND k.exchange_id > 0
ORDER BY unknown_source NULLS FIRST, known_source NULLS FIRST, unknown_exchange, known_exchange, unknown_id, known_id
