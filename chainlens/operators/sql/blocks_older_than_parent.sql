WITH nodes AS (SELECT DISTINCT block_hash, prev_hash, block_time FROM chain_blocks)
SELECT c.block_hash, c.prev_hash, c.block_time, p.block_time AS parent_time,
       CAST(epoch(p.block_time) AS BIGINT) - CAST(epoch(c.block_time) AS BIGINT) AS behind_s
FROM nodes c JOIN nodes p ON c.prev_hash = p.block_hash
WHERE p.block_time > c.block_time
