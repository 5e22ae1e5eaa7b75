WITH {{series}},
splits (new_shares, old_shares) AS (
    VALUES (2, 1), (3, 1), (4, 1), (5, 1), (10, 1), (1, 2), (1, 3), (1, 4), (1, 5), (1, 10)
),
stepped AS (SELECT *, lag(close) OVER (PARTITION BY symbol_id ORDER BY trade_date) AS previous_close FROM series),
detected AS (
    SELECT symbol_id, trade_date, close, coalesce(new_shares::DOUBLE / old_shares, 1) AS split_ratio
    FROM stepped
    LEFT JOIN splits ON open > 0
                    AND previous_close * old_shares * 100 BETWEEN open * new_shares * 95 AND open * new_shares * 105
)
SELECT *, close::DOUBLE / coalesce(product(split_ratio) OVER later, 1) AS adjusted_close
FROM detected
WINDOW later AS (PARTITION BY symbol_id ORDER BY trade_date ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)
