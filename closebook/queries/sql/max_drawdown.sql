WITH {{series}},
peaked AS (SELECT *, max(close) OVER (PARTITION BY symbol_id ORDER BY trade_date) AS peak FROM series),
troughs AS (
    SELECT *, (close * 100000000)::HUGEINT::DOUBLE / (peak * 100000000)::HUGEINT::DOUBLE AS kept
    FROM peaked WHERE close < peak
    QUALIFY row_number() OVER (PARTITION BY symbol_id ORDER BY kept, trade_date) = 1
)
SELECT s.symbol_id, coalesce(1 - t.kept, 0) AS max_drawdown,
       max(s.trade_date) FILTER (s.trade_date < t.trade_date AND s.close = t.peak) AS peak_date,
       t.trade_date AS trough_date,
       min(s.trade_date) FILTER (s.trade_date > t.trade_date AND s.close >= t.peak) AS recovery_date
FROM series s LEFT JOIN troughs t ON t.symbol_id = s.symbol_id
GROUP BY s.symbol_id, t.kept, t.trade_date
