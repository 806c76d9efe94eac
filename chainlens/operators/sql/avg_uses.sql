WITH events AS (
    SELECT address, block_time, 'spend' AS direction
    FROM (SELECT unnest(inputs) AS address, block_time FROM chain_tx)
    WHERE address IS NOT NULL
    UNION ALL
    SELECT address, block_time, 'receive' AS direction
    FROM (SELECT unnest(outputs) AS address, block_time FROM chain_tx)
    WHERE address IS NOT NULL
),
counts AS (SELECT address, count(*) AS n FROM events GROUP BY address)
SELECT CAST(sum(n) AS DOUBLE) / nullif(count(*), 0) AS avg_uses,
       CAST(sum(n) - count(*) FILTER (WHERE n = 1) AS DOUBLE)
           / nullif(count(*) - count(*) FILTER (WHERE n = 1), 0) AS avg_uses_reused
FROM counts
