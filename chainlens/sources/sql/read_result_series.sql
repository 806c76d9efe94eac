WITH trimmed AS (
    SELECT file, trim(line) AS l FROM series_lines
),
inner_text AS (
    SELECT file, CASE WHEN starts_with(l, '(') AND ends_with(l, ')') THEN l[2:-2] ELSE l END AS t
    FROM trimmed
),
fields AS (
    SELECT file, list_transform(string_split(t, ','), lambda x: trim(x)) AS f FROM inner_text
),
dated AS (
    SELECT file, f,
           CAST(coalesce(
               CASE WHEN regexp_full_match(f[1], '[0-9]{1,2} [0-9]{4}') THEN try_strptime(f[1], '%m %Y') END,
               CASE WHEN regexp_full_match(f[1], '[0-9]{4}-[0-9]{1,2}') THEN try_strptime(f[1], '%Y-%m') END
           ) AS DATE) AS month
    FROM fields
)
SELECT file, month,
       CASE WHEN ends_with(file, 'new_addresses.txt') AND regexp_full_match(f[2], '-?[0-9]+') THEN TRY_CAST(f[2] AS BIGINT) END AS new_addresses,
       CASE WHEN NOT ends_with(file, 'new_addresses.txt') AND regexp_full_match(f[2], '-?[0-9]+') THEN TRY_CAST(f[2] AS BIGINT) END AS blocks,
       CASE WHEN NOT ends_with(file, 'new_addresses.txt') AND regexp_full_match(f[3], '-?[0-9]+') THEN TRY_CAST(f[3] AS BIGINT) END AS transactions,
       CASE WHEN NOT ends_with(file, 'new_addresses.txt') THEN coalesce(
           TRY_CAST(f[4] AS DOUBLE),
           TRY_CAST(regexp_extract(f[4], '\(\s*([-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?)\s*\)$', 1) AS DOUBLE)) END AS volume
FROM dated WHERE month IS NOT NULL
