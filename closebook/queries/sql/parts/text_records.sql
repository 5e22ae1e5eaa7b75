-- A file's "shape" has a letter per field: Text, Number, Day-first date, Iso date or Moment. Capitals are required.
named_files AS (
    SELECT *, string_split(path, '/')[-1] AS short_name, lower(right(path, 4)) AS ending FROM landing_files
),
shaped_files AS (
    SELECT *, CASE
        WHEN path LIKE 'daily files/%' AND ending = '.csv' THEN CASE
            WHEN regexp_matches(upper(short_name), '^(CFE|LIFFE|MGEX|NYBOT|WCE)') THEN 'tDNNNNNn'
            WHEN regexp_matches(upper(short_name), '^(AMEX|ASX|EUREX|FOREX|INDEX|LSE|NASDAQ|NYSE|OTCBB|SGX|TSX|USMF)')
                THEN 'tDNNNNN'
        END
        WHEN path LIKE 'history/%' AND ending = '.txt' THEN 'INNNNNn'
        WHEN path LIKE 'crypto/%' AND ending = '.csv' THEN 'mmnnnnnn'
        WHEN path LIKE 'manual/%' AND ending = '.txt' THEN 'TT'
    END AS shape
    FROM named_files
),
numbered_lines AS (
    SELECT * EXCLUDE (content, lines), generate_subscripts(lines, 1) AS line_no, unnest(lines) AS line
    FROM (
        SELECT *, regexp_split_to_array(decode(content), '\r?\n|\r$') AS lines FROM shaped_files WHERE shape IS NOT NULL
    )
),
split_lines AS (
    SELECT *, [nullif(v, '') FOR v IN string_split(line, CASE shape WHEN 'TT' THEN chr(9) ELSE ',' END)] AS f
    FROM numbered_lines WHERE line_no > 1 AND line != ''
),
field_faults AS (
    SELECT path, line_no, min(CASE
        WHEN len(f) != length(shape) THEN 1
        WHEN v IS NULL THEN CASE WHEN kind = upper(kind) THEN 2 END
        WHEN kind = 'D' AND (NOT regexp_full_match(v, '\d\d-\w{3}-\d{4}') OR try_strptime(v, '%d-%b-%Y') IS NULL) THEN 3
        WHEN kind = 'I' AND (NOT regexp_full_match(v, '\d{4}-\d\d-\d\d') OR try_cast(v AS DATE) IS NULL) THEN 3
        WHEN kind = 'm' AND (NOT regexp_full_match(v, '\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?')
                             OR try_strptime(v, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d']) IS NULL) THEN 3
        WHEN lower(kind) = 'n' AND NOT regexp_full_match(v, '[+-]?(\d{1,30}(\.\d{0,8})?|\.\d{1,8})') THEN 4
        WHEN lower(kind) = 't' AND length(v) > 255 THEN 5
    END) AS fault
    FROM (SELECT *, unnest(f) AS v, shape[generate_subscripts(f, 1)] AS kind FROM split_lines)
    GROUP BY path, line_no
),
records AS MATERIALIZED (
    SELECT *, ['field_count', 'missing', 'bad_date', 'bad_number', 'too_long'][fault] AS reason,
           [try_cast(v AS DECIMAL(38, 8)) FOR v IN f] AS n
    FROM split_lines JOIN field_faults USING (path, line_no)
),
daily_records AS (
    SELECT path, modified_at, line_no, short_name, f[1] AS symbol, try_strptime(f[2], '%d-%b-%Y')::DATE AS trade_date,
           n[3] AS open, n[4] AS high, n[5] AS low, n[6] AS close, n[7] AS volume, n[8] AS open_int
    FROM records WHERE reason IS NULL AND path LIKE 'daily files/%'
),
history_records AS (
    SELECT path, modified_at, line_no, split_part(short_name, '.', 1) AS file_token,
           try_cast(f[1] AS DATE) AS trade_date,
           n[2] AS open, n[3] AS high, n[4] AS low, n[5] AS close, n[6] AS volume, n[7] AS open_int
    FROM records WHERE reason IS NULL AND path LIKE 'history/%'
),
crypto_records AS (
    SELECT path, modified_at, line_no, try_cast(f[1] AS TIMESTAMP) AS start_ts, try_cast(f[2] AS TIMESTAMP) AS end_ts,
           n[3] AS open, n[4] AS high, n[5] AS low, n[6] AS close, n[7] AS volume, n[8] AS market_cap
    FROM records WHERE reason IS NULL AND path LIKE 'crypto/%'
),
manual_records AS (
    SELECT path, modified_at, line_no, short_name[:-5] AS stem, f[1] AS symbol, f[2] AS description
    FROM records WHERE reason IS NULL AND path LIKE 'manual/%'
)
