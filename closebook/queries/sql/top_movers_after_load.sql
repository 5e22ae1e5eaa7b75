WITH {{eod_merge}},
listed_bars AS (SELECT * FROM merged),
{{nasdaq_end}},
{{movers}}
SELECT place, symbol, historic_date, most_recent_date, historic_close, current_close, percent_growth
FROM movers
ORDER BY place
