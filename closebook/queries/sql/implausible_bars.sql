WITH findings AS (
    SELECT *, 'missing_price' AS rule FROM bars WHERE open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL
    UNION ALL SELECT *, 'nonpositive_price' FROM bars WHERE open <= 0 OR high <= 0 OR low <= 0 OR close <= 0
    UNION ALL SELECT *, 'high_below_low' FROM bars WHERE high < low
    UNION ALL SELECT *, 'outside_range' FROM bars WHERE open > high OR open < low OR close > high OR close < low
    UNION ALL SELECT *, 'negative_quantity' FROM bars WHERE volume < 0 OR open_int < 0
)
SELECT bar_id, rule, symbol_id, trade_date, file_name FROM findings LEFT JOIN data_files USING (file_id)
