{{file_parts}},
{{exchange_codes}},
{{eod_rows}},
staged AS (SELECT * EXCLUDE (symbol), row_id AS turn FROM eod_rows WHERE ticker != '' AND exchange_id IS NOT NULL),
rules AS (SELECT true AS by_exchange, true AS skip_unchanged, false AS keep_open_int),
{{price_merge}}
