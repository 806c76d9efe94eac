WITH nodes AS (SELECT DISTINCT block_hash, prev_hash, block_time FROM chain_blocks),
linked AS (
    SELECT c.block_time, CAST(epoch(c.block_time) AS BIGINT) - CAST(epoch(p.block_time) AS BIGINT) AS gap
    FROM nodes c JOIN nodes p ON c.prev_hash = p.block_hash
)
SELECT CAST(date_trunc('month', timezone('UTC', block_time)) AS DATE) AS month,
       count(*) AS intervals, avg(gap) AS avg_interval_s, max(gap) AS max_interval_s
FROM linked GROUP BY 1
