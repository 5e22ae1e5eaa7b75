WITH {{calendar}}
SELECT *, lag(trade_date) OVER (PARTITION BY exchange_id ORDER BY trade_date) AS previous_date,
       trade_date = max(trade_date) OVER (PARTITION BY exchange_id) AS is_latest
FROM calendar
