WITH events AS (
    SELECT address, block_time, 'spend' AS direction
    FROM (SELECT unnest(inputs) AS address, block_time FROM chain_tx)
    WHERE address IS NOT NULL
    UNION ALL
    SELECT address, block_time, 'receive' AS direction
    FROM (SELECT unnest(outputs) AS address, block_time FROM chain_tx)
    WHERE address IS NOT NULL
),
ordered AS (
    SELECT address, row_number() OVER (PARTITION BY address ORDER BY block_time) AS seq,
           CAST(epoch(block_time) AS BIGINT) - lag(CAST(epoch(block_time) AS BIGINT)) OVER (PARTITION BY address ORDER BY block_time) AS gap_s
    FROM events
)
SELECT address, seq, gap_s FROM ordered WHERE seq > 1
