WITH marked AS (
    SELECT *, changed_at > lag(changed_at) OVER (PARTITION BY source_id ORDER BY changed_at)
                           + INTERVAL 30 MINUTES AS starts
    FROM bars
),
runs AS (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY source_id ORDER BY changed_at) AS run FROM marked)
SELECT source_id, min(changed_at) AS started_at, max(changed_at) AS ended_at, count(*) AS bar_count,
       count(*) FILTER (changed_at::DATE - trade_date > 3) AS late_bars,
       min(trade_date) AS first_date, max(trade_date) AS last_date
FROM runs
GROUP BY source_id, run
