WITH {{listed_bars}},
ends AS (
    SELECT exchange_id, max(trade_date) AS most_recent_date, 0 AS min_price,
           unnest(['1 day', '1 week', '1 month', '6 months', '1 year']) AS lookback
    FROM listed_bars GROUP BY exchange_id
),
{{movers}}
SELECT exchange_id, lookback,
       place, symbol, historic_date, most_recent_date, historic_close, current_close, percent_growth
FROM movers
