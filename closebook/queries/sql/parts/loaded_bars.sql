SELECT bar_id, old_bar_id, source_id, exchange_id, symbol, trade_date, open, high, low, close, volume, open_int,
       file_id, changed_by, changed_at, action
FROM merged
