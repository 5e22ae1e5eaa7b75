WITH {{returns}}
SELECT symbol_id, trade_date, close, lag(trade_date) OVER by_date AS previous_date, ratio - 1 AS daily_return,
       CASE WHEN count(ratio) OVER (by_date ROWS 19 PRECEDING) = 20
            THEN stddev_samp(ln(ratio)) OVER (by_date ROWS 19 PRECEDING) * sqrt(252) END AS volatility
FROM moves
WINDOW by_date AS (PARTITION BY symbol_id ORDER BY trade_date)
