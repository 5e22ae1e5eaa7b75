WITH used AS (SELECT row_id, end_ts, close FROM stage_crypto WHERE end_ts IS NOT NULL AND close > 0),
prices AS (SELECT * FROM used QUALIFY row_id = max(row_id) OVER (PARTITION BY end_ts)),
lookbacks (lookback, span) AS (
    VALUES ('hour', INTERVAL 1 HOUR), ('day', INTERVAL 24 HOURS), ('six_months', INTERVAL 6 MONTHS)
),
targets AS (SELECT row_id, lookback, end_ts, close, end_ts - span AS target_ts FROM used, lookbacks)
SELECT t.*, h.row_id AS historic_row_id, h.end_ts AS historic_ts, h.close AS historic_close,
       t.close - h.close AS absolute_growth,
       ((absolute_growth * 100000000)::HUGEINT * 1000000 // (h.close * 100000000)::HUGEINT)
           ::DECIMAL(38, 0) * 0.000001 AS percent_growth
FROM targets t ASOF LEFT JOIN prices h ON t.target_ts >= h.end_ts
