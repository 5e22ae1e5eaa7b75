WITH {{calendar}},
steps AS (
    SELECT *, lag(trade_date) OVER (PARTITION BY symbol_id ORDER BY trade_date) AS previous_date
    FROM traded WHERE exchange_id > 0
)
SELECT s.symbol_id, min(c.trade_date) AS gap_start, s.exchange_id, max(c.trade_date) AS gap_end,
       count(*) AS missing_days
FROM steps s
JOIN calendar c ON c.exchange_id = s.exchange_id AND c.trade_date > s.previous_date AND c.trade_date < s.trade_date
GROUP BY s.symbol_id, s.exchange_id, s.trade_date
