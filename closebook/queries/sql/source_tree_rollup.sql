WITH RECURSIVE above AS (
    SELECT source_id AS node, source_id AS ancestor, parent_id, [source_id] AS trail FROM sources
    UNION ALL
    SELECT a.node, s.source_id, s.parent_id, list_append(a.trail, s.source_id)
    FROM above a JOIN sources s ON s.source_id = a.parent_id
    WHERE NOT list_contains(a.trail, s.source_id)
)
SELECT s.source_id, s.name, r.ancestor AS root_id, (len(r.trail) - 1)::INT AS depth,
       (SELECT count(*) FROM bars b WHERE b.source_id = s.source_id) AS own_bars,
       (SELECT count(*) FROM bars b JOIN above a ON a.node = b.source_id WHERE a.ancestor = s.source_id) AS total_bars,
       (SELECT count(*) FROM data_files f JOIN above a ON a.node = f.source_id WHERE a.ancestor = s.source_id)
           AS total_files
FROM sources s LEFT JOIN above r ON r.node = s.source_id AND r.parent_id IS NULL
