WITH {{listed_bars}},
ends AS (
    SELECT exchange_id, max(trade_date) AS most_recent_date, '6 months' AS lookback, 2 AS min_price
    FROM listed_bars GROUP BY exchange_id, date_trunc('month', trade_date)
),
{{movers}},
reported AS MATERIALIZED (SELECT * FROM movers),
-- A load removes no bar, so stepping back the same number of days finds the reported start again.
reported_ends AS MATERIALIZED (
    SELECT exchange_id, most_recent_date, (most_recent_date - historic_date) || ' days' AS lookback, min_price
    FROM windows
),
restated AS (
    WITH {{eod_merge}},
    listed_bars AS (SELECT * FROM merged),
    ends AS (SELECT * FROM reported_ends),
    {{movers}}
    SELECT * FROM movers
)
SELECT exchange_id, historic_date, most_recent_date, symbol,
       a.place AS reported_place, a.percent_growth AS reported_growth,
       b.place AS restated_place, b.percent_growth AS restated_growth,
       CASE WHEN a.place IS NULL THEN 'entered'
            WHEN b.place IS NULL THEN 'dropped'
            WHEN a.percent_growth IS DISTINCT FROM b.percent_growth THEN 'repriced'
            WHEN a.place != b.place THEN 'displaced'
            ELSE 'confirmed' END AS outcome
FROM reported a FULL JOIN restated b USING (exchange_id, historic_date, most_recent_date, symbol)
