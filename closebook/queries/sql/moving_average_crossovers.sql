WITH {{series}},
sums AS (
    SELECT *, row_number() OVER by_date AS row_no, sum(close) OVER (by_date ROWS 19 PRECEDING) AS short_sum,
           sum(close) OVER (by_date ROWS 49 PRECEDING) AS long_sum
    FROM series
    WINDOW by_date AS (PARTITION BY symbol_id ORDER BY trade_date)
),
gaps AS (
    SELECT *, short_sum * 5 - long_sum * 2 AS gap, lag(short_sum * 5 - long_sum * 2) OVER by_date AS gap_before
    FROM sums
    WINDOW by_date AS (PARTITION BY symbol_id ORDER BY trade_date)
)
SELECT symbol_id, trade_date, CASE WHEN gap > 0 THEN 'up' ELSE 'down' END AS signal, close,
       short_sum::DOUBLE / 20 AS short_average, long_sum::DOUBLE / 50 AS long_average
FROM gaps
WHERE row_no > 50 AND (gap > 0 AND gap_before <= 0 OR gap < 0 AND gap_before >= 0)
