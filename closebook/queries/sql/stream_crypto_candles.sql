WITH periods AS (
    SELECT *, ceil((epoch_us(end_ts) - epoch_us(start_ts)) / 60000000)::BIGINT AS period_minutes
    FROM stage_crypto
    WHERE end_ts > start_ts AND open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL
    QUALIFY row_id = max(row_id) OVER (PARTITION BY start_ts, period_minutes)
)
SELECT start_ts::DATE AS candle_date, period_minutes, arg_min(open, start_ts) AS open, max(high) AS high,
       min(low) AS low, arg_max(close, start_ts) AS close, sum(volume) AS volume, count(*) AS periods
FROM periods
GROUP BY 1, 2
