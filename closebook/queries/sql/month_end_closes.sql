WITH {{series}},
starts AS (SELECT symbol_id, date_trunc('month', min(trade_date)) AS first_month FROM series GROUP BY 1),
months AS (
    SELECT symbol_id,
           last_day(unnest(generate_series(first_month, (SELECT max(trade_date) FROM bars), INTERVAL 1 MONTH)))
               AS month_end
    FROM starts
)
SELECT m.symbol_id, m.month_end, s.trade_date AS price_date, s.close, (m.month_end - s.trade_date)::INT AS age_days
FROM months m ASOF JOIN series s ON s.symbol_id = m.symbol_id AND s.trade_date <= m.month_end
