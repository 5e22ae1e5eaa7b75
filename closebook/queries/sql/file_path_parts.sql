WITH {{file_parts}}
SELECT file_id, dir, short_name, stem, first_token, prefix, parent_folder,
       length(path) <= 255 AND contains(path, '/') AND contains(path[strpos(path, '/'):], '.') AS is_valid
FROM file_parts
