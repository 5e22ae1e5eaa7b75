WITH {{file_parts}},
{{listings}}
SELECT DISTINCT e.code AS exchange_code, s.symbol, f.first_token AS file_token, f.file_name
FROM file_parts f
JOIN listings s ON s.ticker = upper(trim(f.first_token, ' '))
JOIN exchanges e USING (exchange_id)
WHERE f.file_id IN (SELECT file_id FROM stage_ticker)
ORDER BY ALL
