WITH nodes AS (SELECT DISTINCT block_hash, prev_hash, tx_count FROM chain_blocks),
found AS (SELECT block_hash, count(DISTINCT tx_hash) AS n FROM chain_tx GROUP BY block_hash)
SELECT 'repeated_block_rows' AS "check",
       CAST((SELECT count(*) FROM chain_blocks) - (SELECT count(*) FROM (SELECT DISTINCT * FROM chain_blocks)) AS BIGINT) AS violations
UNION ALL SELECT 'repeated_tx_rows',
       CAST((SELECT count(*) FROM chain_tx) - (SELECT count(*) FROM (SELECT DISTINCT * FROM chain_tx)) AS BIGINT)
UNION ALL SELECT 'tx_in_several_blocks',
       (SELECT count(*) FROM (SELECT tx_hash FROM chain_tx GROUP BY tx_hash HAVING count(DISTINCT block_hash) > 1))
UNION ALL SELECT 'tx_without_block',
       (SELECT count(*) FROM chain_tx WHERE block_hash NOT IN (SELECT block_hash FROM chain_blocks))
UNION ALL SELECT 'tx_count_mismatch',
       (SELECT count(*) FROM nodes n LEFT JOIN found f USING (block_hash) WHERE n.tx_count <> coalesce(f.n, 0))
UNION ALL SELECT 'value_mismatch',
       (SELECT count(*) FROM chain_tx WHERE len(outputs) <> len(output_values)
            OR CAST(value_sat AS HUGEINT) <> coalesce(list_sum(list_transform(output_values, lambda x: CAST(coalesce(x, 0) AS HUGEINT))), 0))
UNION ALL SELECT 'parent_missing',
       (SELECT count(*) FROM nodes WHERE prev_hash <> repeat('0', 64) AND prev_hash NOT IN (SELECT block_hash FROM nodes))
