WITH {{text_records}}
SELECT * EXCLUDE (modified_at, line_no, short_name) FROM daily_records
