WITH {{returns}},
days AS (
    SELECT exchange_id, trade_date, count(*) AS members, 1 + avg(move) AS day_factor
    FROM moves JOIN symbols USING (symbol_id) WHERE exchange_id > 0 AND move IS NOT NULL GROUP BY 1, 2
)
SELECT *, 100 * product(day_factor) OVER (PARTITION BY exchange_id ORDER BY trade_date) AS index_level FROM days
