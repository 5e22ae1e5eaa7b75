WITH {{merge_targets}}
SELECT s.symbol_id, (SELECT count(*) FROM pairs p WHERE p.symbol_id = s.symbol_id) AS candidates,
       c.target_id, c.shared_days, c.agreeing_days,
       (SELECT count(*) FROM bars b WHERE b.symbol_id = c.symbol_id) AS bars_moved
FROM symbols s LEFT JOIN chosen c ON c.symbol_id = s.symbol_id
WHERE s.exchange_id = 0
