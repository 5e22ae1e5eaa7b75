{{listings}},
listed_bars AS (SELECT b.*, s.exchange_id, s.ticker FROM bars b JOIN listings s USING (symbol_id))
