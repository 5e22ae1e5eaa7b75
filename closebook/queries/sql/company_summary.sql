SELECT upper(trim(coalesce(name, symbol), ' ')) AS company,
       min(trade_date) AS first_date, max(trade_date) AS last_date, min(low) AS low, max(high) AS high,
       sum(volume) AS volume
FROM bars JOIN symbols USING (symbol_id)
GROUP BY 1
