SELECT tx_hash, count(DISTINCT block_hash) AS blocks, min(block_time) AS first_time,
       max(block_time) AS last_time
FROM chain_tx GROUP BY tx_hash HAVING count(DISTINCT block_hash) >= 2
