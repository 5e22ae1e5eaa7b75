{{file_parts}},
{{history_rows}},
staged AS (SELECT *, row_id AS turn FROM history_rows),
rules AS (SELECT false AS by_exchange, false AS skip_unchanged, false AS keep_open_int),
{{price_merge}}
