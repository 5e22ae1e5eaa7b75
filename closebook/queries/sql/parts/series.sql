series AS (
    SELECT * FROM bars
    WHERE symbol_id IS NOT NULL AND close > 0
    QUALIFY row_number() OVER (PARTITION BY symbol_id, trade_date ORDER BY source_id NULLS LAST, bar_id DESC) = 1
)
