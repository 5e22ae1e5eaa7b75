WITH stored AS (SELECT *, upper(trim(code, ' ')) AS key FROM exchanges),
winners AS (
    SELECT upper(trim(s.code, ' ')) AS key, trim(s.code, ' ') AS code, trim(s.name, ' ') AS description,
           trim(s.country, ' ') AS country, trim(s.currency, ' ') AS currency, trim(s.suffix, ' ') AS suffix,
           trim(s.timezone, ' ') AS timezone, is_intraday, last_trade, advances, declines,
           source_id, file_id, changed_by, changed_at
    FROM stage_exchanges s
    WHERE trim(s.code, ' ') != '' AND file_id IN (SELECT file_id FROM data_files)
    QUALIFY row_number() OVER (PARTITION BY key ORDER BY row_id DESC) = 1
),
updated AS (
    SELECT s.exchange_id, s.exchange_id AS old_exchange_id, s.code, s.wiki_url, w.* EXCLUDE (code), 'updated' AS action
    FROM stored s JOIN winners w ON w.key = s.key
    WHERE s.key NOT IN (SELECT key FROM stored JOIN data_files USING (file_id) WHERE is_locked)
),
merged AS (
    SELECT *, exchange_id AS old_exchange_id, 'kept' AS action
    FROM exchanges WHERE exchange_id NOT IN (SELECT exchange_id FROM updated)
    UNION ALL BY NAME SELECT * FROM updated
    UNION ALL BY NAME
    SELECT greatest(0, (SELECT max(exchange_id) FROM exchanges)) + row_number() OVER (ORDER BY code) AS exchange_id,
           *, 'inserted' AS action
    FROM winners WHERE key NOT IN (SELECT key FROM stored)
)
SELECT exchange_id, old_exchange_id, source_id, file_id, code, description, country, currency, suffix, timezone,
       is_intraday, last_trade, advances, declines, wiki_url, changed_by, changed_at, action
FROM merged
