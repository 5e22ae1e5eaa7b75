eod_rows AS (
    SELECT s.*, upper(trim(s.symbol, ' ')) AS ticker, e.exchange_id
    FROM stage_eod s
    LEFT JOIN file_parts f USING (file_id)
    LEFT JOIN exchange_codes e ON e.code = upper(trim(f.prefix, ' '))
)
