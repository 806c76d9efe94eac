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
events AS (
    SELECT address, block_time, 'spend' AS direction FROM (SELECT unnest(inputs) AS address, block_time FROM parsed) WHERE address IS NOT NULL
    UNION ALL
    SELECT address, block_time, 'receive' FROM (SELECT unnest(outputs) AS address, block_time FROM parsed) WHERE address IS NOT NULL
),
counts AS (
    SELECT address, count(*) AS use_count, max(CAST(epoch(block_time) AS BIGINT)) - min(CAST(epoch(block_time) AS BIGINT)) AS span_s,
           min(CASE WHEN direction = 'receive' THEN block_time END) AS first_received
    FROM events GROUP BY address
),
first_spend AS (
    SELECT c.address, min(e.block_time) AS first_spent
    FROM counts c JOIN events e ON e.address = c.address AND e.direction = 'spend' AND e.block_time >= c.first_received
    GROUP BY c.address
),
profile AS (
    SELECT c.*, CAST(epoch(f.first_spent) AS BIGINT) - CAST(epoch(c.first_received) AS BIGINT) AS hold_s
    FROM counts c LEFT JOIN first_spend f USING (address)
)
SELECT CAST(count(*) AS BIGINT) AS unique_addresses,
       CAST(count(*) FILTER (WHERE use_count = 1) AS BIGINT) AS single_use,
       CAST(sum(use_count) AS DOUBLE) / nullif(count(*), 0) AS avg_uses,
       CAST(sum(use_count) - count(*) FILTER (WHERE use_count = 1) AS DOUBLE)
           / nullif(count(*) - count(*) FILTER (WHERE use_count = 1), 0) AS avg_uses_reused,
       CAST(sum(span_s) AS DOUBLE) / nullif(sum(use_count) - count(*), 0) AS avg_reuse_s,
       avg(hold_s) AS avg_hold_s
FROM profile
