WITH offered AS (
    SELECT 'stage_eod' AS table_name, row_id, source_id, file_id, [changed_by, symbol] AS texts FROM stage_eod
    UNION ALL SELECT 'stage_ticker', row_id, source_id, file_id, [changed_by] FROM stage_ticker
    UNION ALL SELECT 'stage_crypto', row_id, source_id, file_id, [changed_by] FROM stage_crypto
    UNION ALL SELECT 'stage_symbols', row_id, source_id, file_id, [changed_by, code, name] FROM stage_symbols
    UNION ALL SELECT 'stage_manual', row_id, source_id, file_id, [changed_by, symbol, description] FROM stage_manual
    UNION ALL
    SELECT 'stage_exchanges', row_id, source_id, file_id, [changed_by, code, name, country, currency, suffix, timezone]
    FROM stage_exchanges
)
SELECT table_name, row_id, source_id, file_id, CASE
           WHEN source_id IS NOT NULL AND source_id NOT IN (SELECT source_id FROM sources) THEN 'unknown_source'
           WHEN file_id IS NOT NULL AND file_id NOT IN (SELECT file_id FROM data_files) THEN 'unknown_file'
           WHEN list_max([length(text) FOR text IN texts]) > 255 THEN 'too_long'
           ELSE 'admitted'
       END AS status
FROM offered
