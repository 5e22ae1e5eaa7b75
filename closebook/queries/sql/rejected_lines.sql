WITH {{text_records}}
SELECT path, line_no, reason, line FROM records WHERE reason IS NOT NULL
