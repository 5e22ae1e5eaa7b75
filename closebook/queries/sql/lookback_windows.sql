WITH {{calendar}},
ends AS (SELECT exchange_id, max(trade_date) AS end_date FROM calendar GROUP BY 1),
asked AS (
    SELECT *, unnest(['yy', 'yy', 'q', 'M', 'wk', 'd', 'd', 'y', 'w', 'hh']) AS unit,
           unnest([1, 5, 1, 6, 2, -10, 0, 3, 4, 36]) AS amount,
           unnest(['1 year', '5 years', '3 months', '6 months', '14 days', '10 days', '0 days', '3 days', '4 days',
                   '36 hours']) AS span
    FROM ends
),
targets AS (SELECT *, (end_date - span::INTERVAL)::DATE AS target_date FROM asked)
SELECT exchange_id, unit, amount, code, end_date, target_date,
       (SELECT max(trade_date) FROM calendar c WHERE c.exchange_id = t.exchange_id AND trade_date <= target_date)
           AS start_date
FROM targets t JOIN exchanges USING (exchange_id)
