WITH events AS (
    SELECT address, block_time, 'spend' AS direction
    FROM (SELECT unnest(inputs) AS address, block_time FROM chain_tx)
    WHERE address IS NOT NULL
    UNION ALL
    SELECT address, block_time, 'receive' AS direction
    FROM (SELECT unnest(outputs) AS address, block_time FROM chain_tx)
    WHERE address IS NOT NULL
)
SELECT CAST(date_trunc('month', timezone('UTC', block_time)) AS DATE) AS month, count(DISTINCT address) AS active_addresses,
       count(DISTINCT address) FILTER (WHERE direction = 'receive') AS receiving,
       count(DISTINCT address) FILTER (WHERE direction = 'spend') AS spending
FROM events GROUP BY 1
