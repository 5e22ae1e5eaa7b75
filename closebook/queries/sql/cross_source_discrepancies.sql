WITH closes AS (
    SELECT * FROM bars
    WHERE source_id IS NOT NULL AND symbol_id IS NOT NULL AND close IS NOT NULL
    QUALIFY bar_id = max(bar_id) OVER (PARTITION BY source_id, symbol_id, trade_date)
)
SELECT symbol_id, trade_date, a.source_id AS source_a, b.source_id AS source_b, a.close AS close_a, b.close AS close_b,
       abs(a.close - b.close)::DOUBLE / greatest(abs(a.close), abs(b.close))::DOUBLE AS relative_gap
FROM closes a JOIN closes b USING (symbol_id, trade_date)
WHERE a.source_id < b.source_id AND abs(a.close - b.close) * 100 > greatest(abs(a.close), abs(b.close))
