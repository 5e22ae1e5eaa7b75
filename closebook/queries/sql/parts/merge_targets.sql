{{series}},
{{listings}},
pairs AS (
    SELECT u.symbol_id, k.symbol_id AS target_id
    FROM listings u JOIN listings k USING (ticker) WHERE u.exchange_id = 0 AND k.exchange_id > 0
),
compared AS (
    SELECT p.symbol_id, p.target_id, count(*) AS shared_days,
           count(*) FILTER (abs(u.close - k.close) * 10 <= k.close) AS agreeing_days
    FROM pairs p
    JOIN series u ON u.symbol_id = p.symbol_id
    JOIN series k ON k.symbol_id = p.target_id AND k.trade_date = u.trade_date
    GROUP BY 1, 2
),
chosen AS (
    SELECT * FROM compared
    WHERE agreeing_days >= 20 AND agreeing_days * 10 >= shared_days * 9
    QUALIFY row_number() OVER (PARTITION BY symbol_id ORDER BY agreeing_days DESC, target_id) = 1
)
