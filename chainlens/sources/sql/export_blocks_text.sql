SELECT CAST(date_trunc('month', timezone('UTC', block_time)) AS DATE) AS month,
       concat_ws(',', block_hash, prev_hash, merkle_root, strftime(timezone('UTC', block_time), '%a %b %d %H:%M:%S UTC %Y'),
                 CAST(work AS VARCHAR), CAST(version AS VARCHAR), CAST(tx_count AS VARCHAR)) AS line
FROM chain_blocks
