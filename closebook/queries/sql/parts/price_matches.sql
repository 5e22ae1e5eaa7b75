{{series}},
lively AS (SELECT symbol_id, count(*) AS days FROM series GROUP BY 1 HAVING count(DISTINCT close) >= 20),
quotes AS (
    SELECT symbol_id, exchange_id, symbol, days, trade_date, close
    FROM series JOIN lively USING (symbol_id) JOIN symbols USING (symbol_id)
),
price_matches AS (
    SELECT u.symbol_id AS unknown_id, k.symbol_id AS known_id, k.exchange_id, u.symbol AS unknown_symbol,
           k.symbol AS known_symbol, upper(trim(u.symbol, ' ')) = upper(trim(k.symbol, ' ')) AS same_ticker,
           u.days AS unknown_days, k.days AS known_days, count(*) AS shared_days
    FROM quotes u JOIN quotes k USING (trade_date, close)
    WHERE u.exchange_id = 0 AND k.exchange_id > 0
    GROUP BY ALL
    HAVING 100 * count(*) >= 80 * least(u.days, k.days)
)
