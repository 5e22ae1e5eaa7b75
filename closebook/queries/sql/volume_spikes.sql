WITH {{series}},
traded AS (
    SELECT *, list_sort(list(volume) OVER (
        PARTITION BY symbol_id ORDER BY trade_date ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING
    )) AS earlier
    FROM series WHERE volume > 0
)
SELECT symbol_id, trade_date, volume, (earlier[10] + earlier[11])::DOUBLE / 2 AS usual_volume,
       volume::DOUBLE / usual_volume AS ratio
FROM traded
WHERE len(earlier) = 20 AND volume * 2 > (earlier[10] + earlier[11]) * 5
