WITH {{series}}
SELECT symbol_id, trade_date, close, count(*) OVER lookback AS lookback_rows,
       max(close) OVER lookback AS prior_high, min(close) OVER lookback AS prior_low,
       coalesce(close > prior_high, false) AS is_new_high, coalesce(close < prior_low, false) AS is_new_low
FROM series
WINDOW lookback AS (
    PARTITION BY symbol_id ORDER BY trade_date RANGE BETWEEN INTERVAL 364 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING
)
