SELECT bar_id, old_bar_id, source_id, exchange_id, symbol, trade_date, open, high, low, close, volume, open_int,
       path, action
FROM merged
