{{series}},
ratios AS (
    SELECT *, units / lag(units) OVER (PARTITION BY symbol_id ORDER BY trade_date) AS ratio
    FROM (SELECT *, (close * 100000000)::HUGEINT::DOUBLE AS units FROM series)
),
moves AS (
    SELECT *, CASE WHEN ratio IS NOT NULL THEN least(greatest(ratio - 1, -0.25), 0.25) END AS move FROM ratios
)
