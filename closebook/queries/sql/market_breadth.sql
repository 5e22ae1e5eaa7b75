WITH {{series}},
stepped AS (SELECT *, lag(close) OVER (PARTITION BY symbol_id ORDER BY trade_date) AS previous_close FROM series),
days AS (
    SELECT exchange_id, trade_date, count(*) FILTER (close > previous_close) AS advances,
           count(*) FILTER (close < previous_close) AS declines, count(*) FILTER (close = previous_close) AS unchanged,
           sum(volume) AS volume
    FROM stepped JOIN symbols USING (symbol_id) WHERE exchange_id IS NOT NULL GROUP BY 1, 2
)
SELECT *, (sum(advances - declines) OVER (PARTITION BY exchange_id ORDER BY trade_date))::BIGINT AS ad_line FROM days
