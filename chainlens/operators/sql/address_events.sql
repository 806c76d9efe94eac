WITH events AS (
    SELECT address, block_time, 'spend' AS direction
    FROM (SELECT unnest(inputs) AS address, block_time FROM chain_tx)
    WHERE address IS NOT NULL
    UNION ALL
    SELECT address, block_time, 'receive' AS direction
    FROM (SELECT unnest(outputs) AS address, block_time FROM chain_tx)
    WHERE address IS NOT NULL
)
SELECT address, block_time, direction FROM events
