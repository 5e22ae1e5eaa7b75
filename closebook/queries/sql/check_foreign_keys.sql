WITH holders AS (
    SELECT 'sources' AS table_name, source_id AS id, parent_id FROM sources
    UNION ALL BY NAME SELECT 'data_files' AS table_name, file_id AS id, source_id FROM data_files
    UNION ALL BY NAME SELECT 'exchanges' AS table_name, exchange_id AS id, source_id, file_id FROM exchanges
    UNION ALL BY NAME
    SELECT 'symbols' AS table_name, symbol_id AS id, source_id, file_id, exchange_id, type_id FROM symbols
    UNION ALL BY NAME SELECT 'bars' AS table_name, bar_id AS id, source_id, file_id, symbol_id FROM bars
    UNION ALL BY NAME SELECT 'stage_eod' AS table_name, row_id AS id, source_id, file_id FROM stage_eod
    UNION ALL BY NAME SELECT 'stage_ticker' AS table_name, row_id AS id, source_id, file_id FROM stage_ticker
    UNION ALL BY NAME SELECT 'stage_crypto' AS table_name, row_id AS id, source_id, file_id FROM stage_crypto
    UNION ALL BY NAME SELECT 'stage_exchanges' AS table_name, row_id AS id, source_id, file_id FROM stage_exchanges
    UNION ALL BY NAME SELECT 'stage_symbols' AS table_name, row_id AS id, source_id, file_id FROM stage_symbols
    UNION ALL BY NAME SELECT 'stage_manual' AS table_name, row_id AS id, source_id, file_id FROM stage_manual
)
SELECT table_name, column_name, missing_id, count(*) AS orphan_rows, min(id) AS first_id
FROM holders UNPIVOT (missing_id FOR column_name IN (parent_id, source_id, file_id, exchange_id, symbol_id, type_id))
WHERE CASE column_name
    WHEN 'file_id' THEN missing_id NOT IN (SELECT file_id FROM data_files)
    WHEN 'exchange_id' THEN missing_id NOT IN (SELECT exchange_id FROM exchanges)
    WHEN 'symbol_id' THEN missing_id NOT IN (SELECT symbol_id FROM symbols)
    WHEN 'type_id' THEN missing_id NOT BETWEEN 0 AND 4
    ELSE missing_id NOT IN (SELECT source_id FROM sources)
END
GROUP BY 1, 2, 3
