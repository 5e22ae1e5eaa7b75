WITH {{listings}}
SELECT symbol_id, symbol, name, e.code AS exchange_code, e.description AS exchange_description
FROM listings JOIN exchanges e USING (exchange_id)
WHERE ticker IN (SELECT ticker FROM listings GROUP BY ticker HAVING count(*) > 1)
ORDER BY ticker, name NULLS FIRST, exchange_code, exchange_description NULLS FIRST, symbol_id
