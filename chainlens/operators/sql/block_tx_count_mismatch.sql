WITH found AS (
    SELECT block_hash, count(DISTINCT tx_hash) AS tx_found FROM chain_tx GROUP BY block_hash
)
SELECT b.block_hash, b.tx_count, coalesce(f.tx_found, 0) AS tx_found
FROM (SELECT DISTINCT block_hash, tx_count FROM chain_blocks) b LEFT JOIN found f USING (block_hash)
WHERE b.tx_count <> coalesce(f.tx_found, 0)
