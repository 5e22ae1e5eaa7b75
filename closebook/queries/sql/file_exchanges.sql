WITH {{file_parts}},
{{exchange_codes}}
SELECT file_id, named_by, code AS exchange_code, exchange_id
FROM file_parts UNPIVOT (piece FOR named_by IN (prefix, parent_folder, stem))
JOIN exchange_codes ON code = upper(trim(piece, ' '))
