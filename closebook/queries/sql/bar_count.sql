SELECT count(*) AS bar_count, format('{:,}', count(*)) AS formatted FROM bars
