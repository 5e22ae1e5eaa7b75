SELECT b.bar_id, e.code AS exchange_code, r.name AS source_name, s.name, b.trade_date,
       b.open, b.close, b.high, b.low, b.volume
FROM bars b
JOIN symbols s ON s.symbol_id = b.symbol_id
JOIN sources r ON r.source_id = b.source_id
JOIN exchanges e ON e.exchange_id = s.exchange_id
WHERE upper(trim(s.name, ' ')) = 'VELMORIX MOTORS INC'
ORDER BY b.trade_date, b.bar_id
