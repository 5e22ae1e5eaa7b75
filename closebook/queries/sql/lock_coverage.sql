WITH stored AS (
    SELECT 'bars' AS table_name, source_id, file_id FROM bars
    UNION ALL SELECT 'symbols', source_id, file_id FROM symbols
    UNION ALL SELECT 'exchanges', source_id, file_id FROM exchanges
)
SELECT table_name, s.source_id, count(*) AS total_rows, count(*) FILTER (f.is_locked) AS locked_rows,
       count(*) FILTER (f.file_id IS NULL) AS unfiled_rows,
       total_rows - locked_rows - CASE table_name WHEN 'bars' THEN unfiled_rows ELSE 0 END AS updatable_rows
FROM stored s LEFT JOIN data_files f ON f.file_id = s.file_id
GROUP BY 1, 2
