WITH {{file_parts}},
{{exchange_codes}},
{{eod_rows}},
{{history_rows}},
{{listings}}
SELECT 'eod' AS feed, ticker AS symbol, exchange_id, 4::BIGINT AS type_id, source_id, file_id, changed_by, changed_at
FROM eod_rows r
WHERE ticker != '' AND exchange_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM listings s WHERE s.ticker = r.ticker AND s.exchange_id = r.exchange_id)
QUALIFY row_id = min(row_id) OVER (PARTITION BY ticker, exchange_id)
UNION ALL
SELECT 'ticker', ticker, exchange_id, 4, source_id, file_id, changed_by, changed_at
FROM history_rows
WHERE ticker NOT IN (SELECT ticker FROM listings)
QUALIFY row_id = max(row_id) OVER (PARTITION BY ticker)
