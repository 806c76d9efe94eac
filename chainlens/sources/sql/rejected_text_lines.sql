WITH raw AS (
    SELECT file, line, list_transform(string_split(regexp_replace(line, '\r\z', ''), ','), lambda x: trim(x)) AS f
    FROM tx_lines
),
typed AS (
    SELECT file, line, f, len(f) AS n,
           (CASE WHEN f[9] = '' THEN []::VARCHAR[] ELSE list_transform(string_split(f[9], ':'), lambda e: CASE WHEN e = 'null' THEN NULL ELSE e END) END) AS value_text
    FROM raw
),
checked AS (
    SELECT *,
           CASE
               WHEN trim(regexp_replace(line, '\r\z', '')) = '' THEN 'empty line'
               WHEN n <> 9 THEN 'expected 9 fields'
               WHEN NOT (regexp_full_match(f[3], '^[A-Za-z]{3} ([A-Za-z]{3}) ([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2}) (UTC|CDT|CST) ([0-9]{4})$') AND (try_strptime(regexp_extract(f[3], '^[A-Za-z]{3} ([A-Za-z]{3}) ([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2}) (UTC|CDT|CST) ([0-9]{4})$', 1) || ' ' || regexp_extract(f[3], '^[A-Za-z]{3} ([A-Za-z]{3}) ([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2}) (UTC|CDT|CST) ([0-9]{4})$', 2) || ' ' || regexp_extract(f[3], '^[A-Za-z]{3} ([A-Za-z]{3}) ([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2}) (UTC|CDT|CST) ([0-9]{4})$', 3) || ':' || regexp_extract(f[3], '^[A-Za-z]{3} ([A-Za-z]{3}) ([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2}) (UTC|CDT|CST) ([0-9]{4})$', 4) || ':' || regexp_extract(f[3], '^[A-Za-z]{3} ([A-Za-z]{3}) ([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2}) (UTC|CDT|CST) ([0-9]{4})$', 5) || ' ' || regexp_extract(f[3], '^[A-Za-z]{3} ([A-Za-z]{3}) ([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2}) (UTC|CDT|CST) ([0-9]{4})$', 7), '%b %d %H:%M:%S %Y') + CASE regexp_extract(f[3], '^[A-Za-z]{3} ([A-Za-z]{3}) ([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2}) (UTC|CDT|CST) ([0-9]{4})$', 6) WHEN 'CDT' THEN INTERVAL 5 HOUR WHEN 'CST' THEN INTERVAL 6 HOUR ELSE INTERVAL 0 HOUR END) IS NOT NULL) THEN 'unreadable time'
               WHEN NOT (regexp_full_match(f[4], '-?[0-9]+') AND TRY_CAST(f[4] AS BIGINT) IS NOT NULL) THEN 'value_sat is not an integer in range'
               WHEN NOT (regexp_full_match(f[5], '-?[0-9]+') AND TRY_CAST(f[5] AS INTEGER) IS NOT NULL) THEN 'size_bytes is not an integer in range'
               WHEN f[6] NOT IN ('true', 'false') THEN 'is_coinbase is not true or false'
               WHEN list_bool_or(list_transform(value_text, lambda v: v IS NOT NULL AND NOT (regexp_full_match(v, '-?[0-9]+') AND TRY_CAST(v AS BIGINT) IS NOT NULL))) THEN 'output_values holds a non-integer'
               WHEN len((CASE WHEN f[8] = '' THEN []::VARCHAR[] ELSE list_transform(string_split(f[8], ':'), lambda e: CASE WHEN e = 'null' THEN NULL ELSE e END) END)) <> len(value_text) THEN 'outputs and output_values differ in length'
           END AS reason
    FROM typed
),
parsed AS (
    SELECT file, line, reason,
           f[1] AS tx_hash, f[2] AS block_hash, (try_strptime(regexp_extract(f[3], '^[A-Za-z]{3} ([A-Za-z]{3}) ([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2}) (UTC|CDT|CST) ([0-9]{4})$', 1) || ' ' || regexp_extract(f[3], '^[A-Za-z]{3} ([A-Za-z]{3}) ([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2}) (UTC|CDT|CST) ([0-9]{4})$', 2) || ' ' || regexp_extract(f[3], '^[A-Za-z]{3} ([A-Za-z]{3}) ([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2}) (UTC|CDT|CST) ([0-9]{4})$', 3) || ':' || regexp_extract(f[3], '^[A-Za-z]{3} ([A-Za-z]{3}) ([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2}) (UTC|CDT|CST) ([0-9]{4})$', 4) || ':' || regexp_extract(f[3], '^[A-Za-z]{3} ([A-Za-z]{3}) ([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2}) (UTC|CDT|CST) ([0-9]{4})$', 5) || ' ' || regexp_extract(f[3], '^[A-Za-z]{3} ([A-Za-z]{3}) ([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2}) (UTC|CDT|CST) ([0-9]{4})$', 7), '%b %d %H:%M:%S %Y') + CASE regexp_extract(f[3], '^[A-Za-z]{3} ([A-Za-z]{3}) ([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2}) (UTC|CDT|CST) ([0-9]{4})$', 6) WHEN 'CDT' THEN INTERVAL 5 HOUR WHEN 'CST' THEN INTERVAL 6 HOUR ELSE INTERVAL 0 HOUR END) AS block_time,
           CAST(f[4] AS BIGINT) AS value_sat, CAST(f[5] AS INTEGER) AS size_bytes,
           f[6] = 'true' AS is_coinbase, (CASE WHEN f[7] = '' THEN []::VARCHAR[] ELSE list_transform(string_split(f[7], ':'), lambda e: CASE WHEN e = 'null' THEN NULL ELSE e END) END) AS inputs, (CASE WHEN f[8] = '' THEN []::VARCHAR[] ELSE list_transform(string_split(f[8], ':'), lambda e: CASE WHEN e = 'null' THEN NULL ELSE e END) END) AS outputs,
           list_transform(value_text, lambda v: CAST(v AS BIGINT)) AS output_values
    FROM checked WHERE reason IS NULL
),
braw AS (
    SELECT file, line, list_transform(string_split(regexp_replace(line, '\r\z', ''), ','), lambda x: trim(x)) AS f
    FROM block_lines
),
bchecked AS (
    SELECT file, line, f,
           CASE
               WHEN trim(regexp_replace(line, '\r\z', '')) = '' THEN 'empty line'
               WHEN len(f) <> 7 THEN 'expected 7 fields'
               WHEN NOT (regexp_full_match(f[4], '^[A-Za-z]{3} ([A-Za-z]{3}) ([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2}) (UTC|CDT|CST) ([0-9]{4})$') AND (try_strptime(regexp_extract(f[4], '^[A-Za-z]{3} ([A-Za-z]{3}) ([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2}) (UTC|CDT|CST) ([0-9]{4})$', 1) || ' ' || regexp_extract(f[4], '^[A-Za-z]{3} ([A-Za-z]{3}) ([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2}) (UTC|CDT|CST) ([0-9]{4})$', 2) || ' ' || regexp_extract(f[4], '^[A-Za-z]{3} ([A-Za-z]{3}) ([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2}) (UTC|CDT|CST) ([0-9]{4})$', 3) || ':' || regexp_extract(f[4], '^[A-Za-z]{3} ([A-Za-z]{3}) ([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2}) (UTC|CDT|CST) ([0-9]{4})$', 4) || ':' || regexp_extract(f[4], '^[A-Za-z]{3} ([A-Za-z]{3}) ([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2}) (UTC|CDT|CST) ([0-9]{4})$', 5) || ' ' || regexp_extract(f[4], '^[A-Za-z]{3} ([A-Za-z]{3}) ([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2}) (UTC|CDT|CST) ([0-9]{4})$', 7), '%b %d %H:%M:%S %Y') + CASE regexp_extract(f[4], '^[A-Za-z]{3} ([A-Za-z]{3}) ([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2}) (UTC|CDT|CST) ([0-9]{4})$', 6) WHEN 'CDT' THEN INTERVAL 5 HOUR WHEN 'CST' THEN INTERVAL 6 HOUR ELSE INTERVAL 0 HOUR END) IS NOT NULL) THEN 'unreadable time'
               WHEN NOT regexp_full_match(f[5], '-?[0-9]{1,38}') THEN 'work is not an integer'
               WHEN NOT (regexp_full_match(f[6], '-?[0-9]+') AND TRY_CAST(f[6] AS BIGINT) IS NOT NULL) THEN 'version is not a 64-bit integer'
               WHEN NOT (regexp_full_match(f[7], '-?[0-9]+') AND TRY_CAST(f[7] AS INTEGER) IS NOT NULL) THEN 'tx_count is not a 32-bit integer'
           END AS reason
    FROM braw
),
bparsed AS (
    SELECT f[1] AS block_hash, f[2] AS prev_hash, f[3] AS merkle_root, (try_strptime(regexp_extract(f[4], '^[A-Za-z]{3} ([A-Za-z]{3}) ([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2}) (UTC|CDT|CST) ([0-9]{4})$', 1) || ' ' || regexp_extract(f[4], '^[A-Za-z]{3} ([A-Za-z]{3}) ([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2}) (UTC|CDT|CST) ([0-9]{4})$', 2) || ' ' || regexp_extract(f[4], '^[A-Za-z]{3} ([A-Za-z]{3}) ([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2}) (UTC|CDT|CST) ([0-9]{4})$', 3) || ':' || regexp_extract(f[4], '^[A-Za-z]{3} ([A-Za-z]{3}) ([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2}) (UTC|CDT|CST) ([0-9]{4})$', 4) || ':' || regexp_extract(f[4], '^[A-Za-z]{3} ([A-Za-z]{3}) ([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2}) (UTC|CDT|CST) ([0-9]{4})$', 5) || ' ' || regexp_extract(f[4], '^[A-Za-z]{3} ([A-Za-z]{3}) ([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2}) (UTC|CDT|CST) ([0-9]{4})$', 7), '%b %d %H:%M:%S %Y') + CASE regexp_extract(f[4], '^[A-Za-z]{3} ([A-Za-z]{3}) ([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2}) (UTC|CDT|CST) ([0-9]{4})$', 6) WHEN 'CDT' THEN INTERVAL 5 HOUR WHEN 'CST' THEN INTERVAL 6 HOUR ELSE INTERVAL 0 HOUR END) AS block_time,
           CAST(f[5] AS DECIMAL(38,0)) AS work, CAST(f[6] AS BIGINT) AS version, CAST(f[7] AS INTEGER) AS tx_count
    FROM bchecked WHERE reason IS NULL
)
SELECT 'block_lines' AS source, file, line, reason FROM bchecked WHERE reason IS NOT NULL
UNION ALL
SELECT 'tx_lines', file, line, reason FROM checked WHERE reason IS NOT NULL
