WITH spans AS (
    SELECT file_id, min(trade_date) AS first_date, max(trade_date) AS last_date FROM bars GROUP BY 1
),
decided AS (
    SELECT file_id, first_date, last_date,
           CASE WHEN is_locked THEN 'already_locked' WHEN last_date < '2024-01-01' THEN 'locked' ELSE 'open' END AS action
    FROM data_files LEFT JOIN spans USING (file_id)
)
SELECT file_id, action != 'open' AS is_locked, action, first_date, last_date,
       (SELECT count(*) FROM bars WHERE file_id = f.file_id AND action != 'open') AS protected_bars,
       (SELECT count(*) FROM symbols WHERE file_id = f.file_id AND action != 'open') AS protected_symbols,
       (SELECT count(*) FROM exchanges WHERE file_id = f.file_id AND action != 'open') AS protected_exchanges
FROM decided f
