SELECT row_id, trade_date,
       (SELECT coalesce(max(bar_id), 0) FROM bars) + row_number() OVER (ORDER BY trade_date, row_id) AS bar_id
FROM stage_eod
