traded AS (
    SELECT DISTINCT exchange_id, symbol_id, trade_date
    FROM bars JOIN symbols USING (symbol_id) WHERE exchange_id IS NOT NULL
),
calendar AS (SELECT exchange_id, trade_date, count(*) AS symbol_count FROM traded GROUP BY 1, 2)
