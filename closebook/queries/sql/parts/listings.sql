listings AS (SELECT *, upper(trim(symbol, ' ')) AS ticker FROM symbols)
