SELECT year(trade_date)::INT AS trade_year, source_id, count(*) AS bar_count, count(DISTINCT symbol_id) AS symbol_count,
       min(trade_date) AS first_date, max(trade_date) AS last_date, sum(close) AS close_sum, sum(volume) AS volume_sum
FROM bars
GROUP BY 1, 2
