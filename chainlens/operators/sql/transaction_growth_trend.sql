WITH pts AS (
    SELECT CAST((year(m) - 2009) * 12 + month(m) - 1 AS DOUBLE) AS x, ln(count_rows) AS y
    FROM (SELECT CAST(date_trunc('month', timezone('UTC', block_time)) AS DATE) AS m, count(*) AS count_rows FROM chain_tx GROUP BY 1)
),
fit AS (
    SELECT count(*) AS n, CASE WHEN count(*) >= 2 THEN regr_slope(y, x) END AS slope,
           CASE WHEN count(*) >= 2 THEN regr_intercept(y, x) END AS intercept FROM pts
)
SELECT n AS months, slope, intercept, CASE WHEN slope > 0 THEN ln(2) / slope END AS doubling_months FROM fit
