slashed AS (SELECT *, replace(file_name, '\', '/') AS path FROM data_files),
halved AS (
    SELECT *, string_split(path, '/')[-1] AS short_name,
           coalesce(array_to_string(string_split(path, '/')[:-2], '/'), '') AS dir
    FROM slashed
),
file_parts AS (
    SELECT *,
           CASE WHEN contains(short_name, '.') THEN array_to_string(string_split(short_name, '.')[:-2], '.')
                ELSE short_name END AS stem,
           split_part(short_name, '.', 1) AS first_token,
           CASE WHEN strpos(short_name, '_') > 1 THEN split_part(short_name, '_', 1) END AS prefix,
           CASE WHEN contains(dir, '/') THEN string_split(dir, '/')[-1] END AS parent_folder
    FROM halved
)
