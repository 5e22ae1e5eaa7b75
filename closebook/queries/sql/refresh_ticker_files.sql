WITH {{history_merge}}
SELECT bar_id, source_id, symbol_id, trade_date, open, high, low, close, volume, open_int,
       file_id, changed_by, changed_at, action
FROM merged
WHERE action != 'inserted'
