WITH {{series}}
SELECT symbol_id, trade_date, bar_id, close, volume, lag(trade_date) OVER by_date AS previous_date,
       lag(close) OVER by_date AS previous_close, close - previous_close AS close_change
FROM series
WINDOW by_date AS (PARTITION BY symbol_id ORDER BY trade_date)
QUALIFY trade_date = max(trade_date) OVER (PARTITION BY symbol_id)
