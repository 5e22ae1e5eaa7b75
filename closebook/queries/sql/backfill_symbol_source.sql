WITH {{listings}},
listed AS (
    SELECT upper(trim(symbol, ' ')) AS ticker, arg_max(source_id, row_id) AS listed_source
    FROM stage_manual WHERE source_id IS NOT NULL GROUP BY 1
)
SELECT symbol_id, symbol, exchange_id, coalesce(s.source_id, listed_source) AS source_id,
       s.source_id IS NULL AND listed_source IS NOT NULL AS was_filled
FROM listings s LEFT JOIN listed USING (ticker)
