WITH delivered AS (
    SELECT *, string_split(path, '/')[-1] AS name, CASE
        WHEN path LIKE 'daily files/%' AND path ILIKE '%.csv' THEN 'daily'
        WHEN path LIKE 'archives/%' AND path NOT LIKE 'archives/%/%' AND path ILIKE '%.zip' THEN 'archive'
    END AS kind
    FROM landing_files
)
SELECT path, kind, CASE
           WHEN regexp_matches(upper(name), '^(ASX|FOREX|INDEX|LSE|NASDAQ|NYSE|OTCBB|SGX|TSX|USMF)') THEN 'no_open_int'
           WHEN regexp_matches(upper(name), '^(AMEX|EUREX)') AND kind = 'daily' THEN 'no_open_int'
           WHEN regexp_matches(upper(name), '^(CFE|EUREX|LIFFE|MGEX|NYBOT|WCE)') THEN 'open_int'
           ELSE 'skipped'
       END AS layout,
       CASE WHEN kind = 'archive' THEN name[:-5] END AS archive_stem, octet_length(content) AS size_bytes, modified_at
FROM delivered
WHERE kind IS NOT NULL
