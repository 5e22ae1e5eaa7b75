WITH staged AS (
    SELECT * EXCLUDE (symbol), upper(trim(symbol, ' ')) AS ticker, 0::BIGINT AS exchange_id, row_id AS turn
    FROM stage_eod WHERE trim(symbol, ' ') != ''
),
rules AS (SELECT false AS by_exchange, false AS skip_unchanged, false AS keep_open_int),
{{price_merge}}
{{loaded_bars}}
