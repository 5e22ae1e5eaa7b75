WITH {{price_matches}},
best AS (
    SELECT *, count(*) OVER (PARTITION BY unknown_id) AS matches
    FROM price_matches
    QUALIFY rank() OVER (PARTITION BY unknown_id ORDER BY shared_days DESC, same_ticker DESC) = 1
),
decided AS (
    SELECT unknown_id AS symbol_id, matches, shared_days, if(count(*) = 1, min(known_id), NULL) AS target_id
    FROM best
    GROUP BY unknown_id, matches, shared_days
)
SELECT symbol_id, symbol, coalesce(matches, 0) AS matches,
       CASE WHEN target_id IS NOT NULL THEN 'merged' WHEN matches > 0 THEN 'ambiguous' ELSE 'unmatched' END AS status,
       target_id, shared_days,
       (SELECT count(*) FROM bars WHERE bars.symbol_id = symbols.symbol_id AND target_id IS NOT NULL) AS bars_moved
FROM symbols LEFT JOIN decided USING (symbol_id)
WHERE exchange_id = 0
