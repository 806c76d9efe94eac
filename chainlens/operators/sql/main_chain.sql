WITH RECURSIVE nodes AS (
    SELECT DISTINCT block_hash, prev_hash, work FROM chain_blocks
),
walk(block_hash, root_hash, height, chain_work) AS (
    SELECT block_hash, block_hash, CAST(0 AS BIGINT), CAST(work AS DECIMAL(38,0))
    FROM nodes WHERE prev_hash NOT IN (SELECT block_hash FROM nodes)
    UNION ALL
    SELECT n.block_hash, w.root_hash, w.height + 1, CAST(w.chain_work + n.work AS DECIMAL(38,0))
    FROM walk w JOIN nodes n ON n.prev_hash = w.block_hash
),
best AS (SELECT block_hash FROM walk ORDER BY chain_work DESC, block_hash LIMIT 1),
branch(block_hash) AS (
    SELECT block_hash FROM best
    UNION ALL
    SELECT n.prev_hash FROM branch b JOIN nodes n ON n.block_hash = b.block_hash
    WHERE n.prev_hash IN (SELECT block_hash FROM nodes)
)
SELECT w.block_hash, w.height, w.chain_work FROM walk w WHERE w.block_hash IN (SELECT block_hash FROM branch)
