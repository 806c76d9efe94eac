WITH nodes AS (SELECT DISTINCT block_hash, prev_hash FROM chain_blocks)
SELECT prev_hash AS parent_hash, count(*) AS children,
       prev_hash IN (SELECT block_hash FROM nodes) AS parent_present
FROM nodes GROUP BY prev_hash HAVING count(*) >= 2
