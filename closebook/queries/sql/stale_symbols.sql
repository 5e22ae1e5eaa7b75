WITH {{calendar}},
latest AS (
    SELECT s.symbol_id, s.exchange_id, s.symbol, max(t.trade_date) AS last_date
    FROM symbols s LEFT JOIN traded t USING (symbol_id) WHERE s.exchange_id > 0 GROUP BY ALL
)
SELECT symbol_id, exchange_id, symbol, 'stale' AS status, last_date, count(*) AS days_behind
FROM latest JOIN calendar USING (exchange_id)
WHERE trade_date > last_date
GROUP BY ALL
HAVING count(*) > 5
UNION ALL
SELECT symbol_id, exchange_id, symbol, 'never_traded', NULL, NULL FROM latest WHERE last_date IS NULL
