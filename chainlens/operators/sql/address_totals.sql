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
SELECT CAST(coalesce(sum(n), 0) AS BIGINT) AS total_uses, count(*) AS unique_addresses,
       count(*) FILTER (WHERE n = 1) AS single_use,
       count(*) - count(*) FILTER (WHERE n = 1) AS multi_use,
       CAST(coalesce(sum(n), 0) - count(*) AS BIGINT) AS reuses
FROM counts
