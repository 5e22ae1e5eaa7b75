WITH {{series}},
periods AS (
    SELECT *, 'week' AS grain, date_trunc('week', trade_date)::DATE AS period_start FROM series
    UNION ALL SELECT *, 'month', date_trunc('month', trade_date)::DATE FROM series
)
SELECT symbol_id, grain, period_start, first(open ORDER BY trade_date) AS open, max(high) AS high, min(low) AS low,
       last(close ORDER BY trade_date) AS close, sum(volume) AS volume, count(*) AS trading_days
FROM periods
GROUP BY 1, 2, 3
