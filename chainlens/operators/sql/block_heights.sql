WITH RECURSIVE nodes AS (
    SELECT DISTINCT block_hash, prev_hash, work FROM chain_blocks
),
walk(block_hash, root_hash, height, chain_work) AS (
    SELECT block_hash, block_hash, CAST(0 AS BIGINT), CAST(work AS DECIMAL(38,0))
    FROM nodes WHERE prev_hash NOT IN (SELECT block_hash FROM nodes)
    UNION ALL
    SELECT n.block_hash, w.root_hash, w.height + 1, CAST(w.chain_work + n.work AS DECIMAL(38,0))
    FROM walk w JOIN nodes n ON n.prev_hash = w.block_hash
)
SELECT block_hash, root_hash, height FROM walk
