ends AS (
    SELECT exchange_id, max(trade_date) AS most_recent_date, '6 months' AS lookback, 2 AS min_price
    FROM listed_bars JOIN exchange_codes USING (exchange_id) WHERE code = 'NASDAQ' GROUP BY exchange_id
)
