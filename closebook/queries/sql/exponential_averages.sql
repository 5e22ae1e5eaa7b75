WITH RECURSIVE {{series}},
numbered AS MATERIALIZED (
    SELECT symbol_id, trade_date, close::DOUBLE AS close,
           row_number() OVER (PARTITION BY symbol_id ORDER BY trade_date) AS row_no
    FROM series
),
smoothed AS (
    SELECT symbol_id, trade_date, row_no, close AS fast, close AS slow, 1::DOUBLE AS signal
    FROM numbered WHERE row_no = 1
    UNION ALL
    SELECT n.symbol_id, n.trade_date, n.row_no,
           s.fast + 2 / 13 * (n.close - s.fast) AS next_fast, s.slow + 2 / 27 * (n.close - s.slow) AS next_slow,
           s.signal + 2 / 10 * (next_fast / next_slow - s.signal)
    FROM smoothed s JOIN numbered n ON n.symbol_id = s.symbol_id AND n.row_no = s.row_no + 1
)
SELECT symbol_id, trade_date, fast, slow, fast / slow AS trend, signal FROM smoothed
