WITH {{file_parts}},
{{exchange_codes}},
staged AS (
    SELECT s.source_id, s.file_id, s.changed_by, s.changed_at, upper(trim(s.symbol, ' ')) AS ticker,
           trim(s.description, ' ') AS description, e.exchange_id, s.row_id AS turn
    FROM stage_manual s JOIN file_parts f USING (file_id) JOIN exchange_codes e ON e.code = upper(trim(f.stem, ' '))
    WHERE trim(s.symbol, ' ') != ''
),
{{manual_merge}}
SELECT symbol_id, old_symbol_id, source_id, type_id, exchange_id, symbol, name, description,
       file_id, changed_by, changed_at, action
FROM merged
