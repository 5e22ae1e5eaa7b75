SELECT symbol_id, type_id, exchange_id, file_id, symbol, name, description, changed_by, changed_at
FROM symbols
WHERE source_id IS NULL
