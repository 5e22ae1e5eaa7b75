WITH {{text_records}}
SELECT * EXCLUDE (modified_at, line_no) FROM crypto_records
