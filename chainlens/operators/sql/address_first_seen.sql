WITH first_seen AS (
    SELECT address, min(block_time) AS first_seen
    FROM (SELECT unnest(outputs) AS address, block_time FROM chain_tx)
    WHERE address IS NOT NULL GROUP BY address
),
per_month AS (
    SELECT CAST(date_trunc('month', timezone('UTC', first_seen)) AS DATE) AS month, count(*) AS new_addresses
    FROM first_seen GROUP BY 1
)
SELECT address, first_seen FROM first_seen
