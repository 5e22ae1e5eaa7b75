SELECT f.file_id, f.file_name, f.is_locked, s.name AS source_name,
       (row_number() OVER (PARTITION BY f.file_name ORDER BY f.changed_at, f.file_id))::INT AS load_number,
       coalesce(b.bar_count, 0) AS bar_count,
       (SELECT count(*) FROM symbols y WHERE y.file_id = f.file_id) AS symbol_count,
       b.first_date, b.last_date, (f.changed_at::DATE - b.last_date)::INT AS delay_days
FROM data_files f
LEFT JOIN sources s ON s.source_id = f.source_id
LEFT JOIN (
    SELECT file_id, count(*) AS bar_count, min(trade_date) AS first_date, max(trade_date) AS last_date
    FROM bars GROUP BY file_id
) b ON b.file_id = f.file_id
