WITH {{listed_bars}},
ends AS (
    SELECT exchange_id, max(trade_date) AS most_recent_date, '6 months' AS lookback, 2 AS min_price
    FROM listed_bars GROUP BY exchange_id, last_day(trade_date)
),
{{movers}},
periods AS (
    SELECT exchange_id, most_recent_date AS buy_date,
           lead(most_recent_date) OVER (PARTITION BY exchange_id ORDER BY most_recent_date) AS sell_date
    FROM ends
),
factors AS (
    SELECT p.*, bought.ticker, arg_max(sold.close::DOUBLE / bought.close::DOUBLE, sold.trade_date) AS factor
    FROM periods p
    JOIN quotes bought ON bought.exchange_id = p.exchange_id AND bought.trade_date = buy_date AND bought.close > 0
    JOIN quotes sold ON sold.exchange_id = p.exchange_id AND sold.ticker = bought.ticker AND sold.close > 0
    WHERE sold.trade_date <= sell_date
    GROUP BY ALL
),
means AS (
    SELECT f.exchange_id, buy_date, sell_date, count(place) AS holdings, avg(factor) FILTER (place > 0) AS movers_factor,
           count(*) AS market_size, avg(factor) AS market_factor
    FROM factors f LEFT JOIN movers m ON (m.exchange_id, m.most_recent_date, m.symbol) = (f.exchange_id, buy_date, ticker)
    GROUP BY ALL
    HAVING holdings > 0
)
SELECT exchange_id, buy_date, sell_date, holdings, movers_factor, product(movers_factor) OVER so_far AS movers_value,
       market_size, market_factor, product(market_factor) OVER so_far AS market_value
FROM means
WINDOW so_far AS (PARTITION BY exchange_id ORDER BY buy_date)
