WITH {{listed_bars}},
ends AS (
    SELECT exchange_id, max(trade_date) AS most_recent_date, '6 months' AS lookback, 2 AS min_price
    FROM listed_bars GROUP BY exchange_id, last_day(trade_date)
),
{{movers}}
SELECT exchange_id, place, symbol, historic_date, most_recent_date, historic_close, current_close, percent_growth
FROM movers
