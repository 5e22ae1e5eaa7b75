WITH keys AS (
    SELECT 'bars' AS table_name, concat(source_id, '|', symbol_id, '|', trade_date) AS key_text, bar_id AS id FROM bars
    UNION ALL SELECT 'symbols', concat(upper(trim(symbol, ' ')), '|', exchange_id), symbol_id FROM symbols
    UNION ALL SELECT 'exchanges', upper(trim(code, ' ')), exchange_id FROM exchanges
    UNION ALL SELECT 'data_files', file_name, file_id FROM data_files
)
SELECT table_name, key_text, count(*) AS copies, min(id) AS first_id, max(id) AS last_id
FROM keys
GROUP BY 1, 2
HAVING count(*) > 1
