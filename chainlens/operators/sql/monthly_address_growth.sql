WITH events AS (
    SELECT address, block_time, 'spend' AS direction
    FROM (SELECT unnest(inputs) AS address, block_time FROM chain_tx)
    WHERE address IS NOT NULL
    UNION ALL
    SELECT address, block_time, 'receive' AS direction
    FROM (SELECT unnest(outputs) AS address, block_time FROM chain_tx)
    WHERE address IS NOT NULL
),
active AS (SELECT CAST(date_trunc('month', timezone('UTC', block_time)) AS DATE) AS month, count(DISTINCT address) AS active_addresses
           FROM events GROUP BY 1),
new AS (SELECT month, count(*) AS new_addresses
        FROM (SELECT address, CAST(date_trunc('month', timezone('UTC', min(block_time))) AS DATE) AS month
              FROM events WHERE direction = 'receive' GROUP BY address) GROUP BY month)
SELECT a.month, a.active_addresses, coalesce(n.new_addresses, 0) AS new_addresses,
       CAST(coalesce(n.new_addresses, 0) AS DOUBLE) / a.active_addresses AS new_share
FROM active a LEFT JOIN new n USING (month)
