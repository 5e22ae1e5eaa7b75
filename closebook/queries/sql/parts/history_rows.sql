history_rows AS (
    SELECT s.* REPLACE (CASE WHEN f.dir ILIKE '%/etfs%' THEN 9 ELSE s.source_id END AS source_id),
           upper(trim(f.first_token, ' ')) AS ticker, 0::BIGINT AS exchange_id
    FROM stage_ticker s JOIN file_parts f USING (file_id)
    WHERE trim(f.first_token, ' ') != ''
)
