WITH first_seen AS (
    SELECT address, min(block_time) AS first_seen
    FROM (SELECT unnest(outputs) AS address, block_time FROM chain_tx)
    WHERE address IS NOT NULL GROUP BY address
),
per_month AS (
    SELECT CAST(date_trunc('month', timezone('UTC', first_seen)) AS DATE) AS month, count(*) AS new_addresses
    FROM first_seen GROUP BY 1
),
pts AS (SELECT CAST((year(month) - 2009) * 12 + month(month) - 1 AS DOUBLE) AS x, ln(new_addresses) AS y FROM per_month),
fit AS (SELECT count(*) AS n, regr_slope(y, x) AS b, regr_intercept(y, x) AS a, max(x) AS last_x FROM pts)
SELECT CAST(make_date(2009 + CAST(floor((last_x + s) / 12) AS INTEGER), CAST((last_x + s) % 12 AS INTEGER) + 1, 1) AS DATE) AS month,
       exp(a + b * (last_x + s)) AS predicted_new_addresses
FROM fit, range(1, 13) r(s) WHERE n >= 2
