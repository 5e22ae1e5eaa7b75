WITH {{listed_bars}},
{{exchange_codes}},
{{nasdaq_end}},
{{movers}}
SELECT m.place, m.symbol, coalesce(s.name, m.symbol) AS name,
       m.* EXCLUDE (place, exchange_id, lookback, symbol, symbol_id)
FROM movers m JOIN symbols s ON s.symbol_id = m.symbol_id
ORDER BY place
