WITH RECURSIVE nodes AS (
    SELECT DISTINCT block_hash, prev_hash, work, block_time FROM chain_blocks
),
walk(block_hash, height, chain_work) AS (
    SELECT block_hash, CAST(0 AS BIGINT), CAST(work AS DECIMAL(38,0))
    FROM nodes WHERE prev_hash NOT IN (SELECT block_hash FROM nodes)
    UNION ALL
    SELECT n.block_hash, w.height + 1, CAST(w.chain_work + n.work AS DECIMAL(38,0))
    FROM walk w JOIN nodes n ON n.prev_hash = w.block_hash
),
best AS (SELECT block_hash FROM walk ORDER BY chain_work DESC, block_hash LIMIT 1),
branch(block_hash) AS (
    SELECT block_hash FROM best
    UNION ALL
    SELECT n.prev_hash FROM branch b JOIN nodes n ON n.block_hash = b.block_hash
    WHERE n.prev_hash IN (SELECT block_hash FROM nodes)
),
tagged AS (
    SELECT CAST(date_trunc('month', timezone('UTC', block_time)) AS DATE) AS month, 1 AS b, 0 AS t, NULL::BIGINT AS v
    FROM nodes WHERE block_hash IN (SELECT block_hash FROM branch)
    UNION ALL
    SELECT CAST(date_trunc('month', timezone('UTC', block_time)) AS DATE), 0, 1, value_sat
    FROM (SELECT DISTINCT ON (tx_hash, block_hash) * FROM chain_tx)
    WHERE block_hash IN (SELECT block_hash FROM branch)
)
SELECT month, CAST(sum(b) AS BIGINT) AS blocks, CAST(sum(t) AS BIGINT) AS transactions,
       CAST(coalesce(sum(CAST(v AS DECIMAL(38,0))), 0) AS DECIMAL(38,0)) * CAST(0.00000001 AS DECIMAL(9,8)) AS volume_btc
FROM tagged GROUP BY month
