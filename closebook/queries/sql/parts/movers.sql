-- Ranks "listed_bars" within each of "ends": an exchange, its end date, a look-back and a minimum price.
quotes AS (
    SELECT * FROM listed_bars
    QUALIFY row_number() OVER (
        PARTITION BY exchange_id, ticker, trade_date ORDER BY source_id NULLS LAST, symbol_id, bar_id DESC
    ) = 1
),
windows AS (
    SELECT e.*, max(d.trade_date) AS historic_date
    FROM ends e JOIN (SELECT DISTINCT exchange_id, trade_date FROM listed_bars) d USING (exchange_id)
    WHERE d.trade_date <= e.most_recent_date - e.lookback::INTERVAL
    GROUP BY ALL
),
paired AS (
    SELECT w.exchange_id, w.lookback, c.ticker AS symbol, c.symbol_id, w.historic_date, w.most_recent_date,
           h.open AS historic_open, c.open AS current_open, h.high AS historic_high, c.high AS current_high,
           h.low AS historic_low, c.low AS current_low, h.close AS historic_close, c.close AS current_close,
           h.volume AS historic_volume, c.volume AS current_volume,
           ((((c.close - h.close) * 100000000)::HUGEINT * 1000000) // nullif((h.close * 100000000)::HUGEINT, 0))
               ::DECIMAL(38, 0) * 0.000001 AS percent_growth,
           c.close - h.close AS absolute_growth
    FROM windows w
    JOIN quotes h ON h.exchange_id = w.exchange_id AND h.trade_date = w.historic_date
    JOIN quotes c ON c.exchange_id = w.exchange_id AND c.trade_date = w.most_recent_date AND c.ticker = h.ticker
    WHERE greatest(h.open, h.high, h.low, h.close, c.open, c.high, c.low, c.close) >= w.min_price
),
movers AS (
    SELECT (row_number() OVER (
               PARTITION BY exchange_id, lookback, most_recent_date ORDER BY percent_growth DESC NULLS LAST, symbol
           ))::INT AS place, *
    FROM paired
    QUALIFY place <= 37
)
