WITH braw AS (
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
SELECT *, CAST(date_trunc('month', block_time) AS DATE) AS month FROM bparsed
