WITH {{series}},
offered AS (
    SELECT symbol_id, trade_date, count(*) AS bar_count, count(DISTINCT source_id) AS source_count
    FROM bars WHERE close > 0 GROUP BY 1, 2
)
SELECT symbol_id, trade_date, bar_id, source_id, file_id, open, high, low, close, volume, open_int,
       bar_count, source_count
FROM series JOIN offered USING (symbol_id, trade_date)
