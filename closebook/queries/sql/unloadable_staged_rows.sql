WITH {{file_parts}},
codes AS (
    SELECT upper(trim(code, ' ')) AS code FROM exchanges
    UNION SELECT upper(trim(code, ' ')) FROM stage_exchanges JOIN data_files USING (file_id) WHERE trim(code, ' ') != ''
),
staged AS (
    SELECT 'load_exchanges' AS load, row_id, source_id, file_id, code AS label FROM stage_exchanges
    UNION ALL SELECT 'load_daily_symbols', row_id, source_id, file_id, code FROM stage_symbols
    UNION ALL SELECT 'load_manual_symbols', row_id, source_id, file_id, symbol FROM stage_manual
    UNION ALL SELECT 'load_eod_daily', row_id, source_id, file_id, symbol FROM stage_eod
    UNION ALL
    SELECT 'load_ticker_files', row_id, s.source_id, file_id, first_token
    FROM stage_ticker s LEFT JOIN file_parts USING (file_id)
)
SELECT load, row_id, s.source_id, s.file_id, CASE
           WHEN f.file_id IS NULL THEN 'unregistered_file'
           WHEN coalesce(trim(label, ' '), '') = '' THEN if(load = 'load_exchanges', 'blank_code', 'blank_ticker')
           WHEN load = 'load_daily_symbols' AND parent_folder IS NULL THEN 'no_exchange_folder'
           WHEN load IN ('load_eod_daily', 'load_manual_symbols') AND e.code IS NULL THEN 'unknown_exchange'
       END AS reason
FROM staged s
LEFT JOIN file_parts f ON f.file_id = s.file_id
LEFT JOIN codes e ON e.code = upper(trim(if(load = 'load_eod_daily', prefix, stem), ' '))
WHERE reason IS NOT NULL
UNION ALL
SELECT 'load_crypto', row_id, source_id, file_id, 'no_end_time' FROM stage_crypto WHERE end_ts IS NULL
