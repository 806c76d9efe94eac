WITH events AS (
    SELECT address, block_time, 'spend' AS direction
    FROM (SELECT unnest(inputs) AS address, block_time FROM chain_tx)
    WHERE address IS NOT NULL
    UNION ALL
    SELECT address, block_time, 'receive' AS direction
    FROM (SELECT unnest(outputs) AS address, block_time FROM chain_tx)
    WHERE address IS NOT NULL
),
spans AS (SELECT count(*) AS n, max(CAST(epoch(block_time) AS BIGINT)) - min(CAST(epoch(block_time) AS BIGINT)) AS span
          FROM events GROUP BY address)
SELECT CAST(sum(span) AS DOUBLE) / nullif(sum(n - 1), 0) AS avg_reuse_s FROM spans
