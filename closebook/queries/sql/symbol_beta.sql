WITH {{returns}},
paired AS (
    SELECT symbol_id, exchange_id, move, avg(move) OVER (PARTITION BY exchange_id, trade_date) AS market
    FROM moves JOIN symbols USING (symbol_id) WHERE exchange_id > 0 AND move IS NOT NULL
)
SELECT symbol_id, exchange_id, count(*) AS return_count,
       CASE WHEN min(market) < max(market) THEN regr_slope(move, market) END AS beta,
       CASE WHEN min(market) < max(market) AND min(move) < max(move) THEN corr(move, market) END AS correlation
FROM paired
GROUP BY 1, 2
HAVING count(*) >= 60
