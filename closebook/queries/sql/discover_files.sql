SELECT path, CASE
           WHEN path LIKE 'daily files/%' AND path ILIKE '%.csv' THEN 'daily'
           WHEN path LIKE 'archives/%' AND path NOT LIKE 'archives/%/%' AND path ILIKE '%.zip' THEN 'archive'
           WHEN path LIKE 'history/%' AND path ILIKE '%.txt' THEN 'history'
           WHEN path LIKE 'crypto/%' AND path ILIKE '%.csv' THEN 'crypto'
           WHEN path LIKE 'manual/%' AND path ILIKE '%.txt' THEN 'manual'
           WHEN path LIKE 'lists/%' AND path ILIKE '%/exchanges.xml' THEN 'exchanges'
           WHEN path LIKE 'lists/%' AND path ILIKE '%/symbols.xml' THEN 'symbols'
       END AS feed,
       octet_length(content) AS size_bytes, modified_at
FROM landing_files
