WITH events AS (
    SELECT address, block_time, 'spend' AS direction
    FROM (SELECT unnest(inputs) AS address, block_time FROM chain_tx)
    WHERE address IS NOT NULL
    UNION ALL
    SELECT address, block_time, 'receive' AS direction
    FROM (SELECT unnest(outputs) AS address, block_time FROM chain_tx)
    WHERE address IS NOT NULL
),
counts AS (
    SELECT address, count(*) AS use_count,
           max(CAST(epoch(block_time) AS BIGINT)) - min(CAST(epoch(block_time) AS BIGINT)) AS span_s,
           min(CASE WHEN direction = 'receive' THEN block_time END) AS first_received
    FROM events GROUP BY address
),
first_spend AS (
    SELECT c.address, min(e.block_time) AS first_spent
    FROM counts c JOIN events e ON e.address = c.address AND e.direction = 'spend'
         AND e.block_time >= c.first_received
    GROUP BY c.address
),
profile AS (
    SELECT c.address, c.use_count, c.span_s, c.first_received, f.first_spent,
           CAST(epoch(f.first_spent) AS BIGINT) - CAST(epoch(c.first_received) AS BIGINT) AS hold_s
    FROM counts c LEFT JOIN first_spend f USING (address)
)
SELECT address, use_count, span_s, first_received, hold_s FROM profile
