exchange_codes AS (SELECT upper(trim(code, ' ')) AS code, min(exchange_id) AS exchange_id FROM exchanges GROUP BY 1)
