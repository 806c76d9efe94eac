SELECT DISTINCT tx_hash, block_hash, block_time FROM chain_tx
WHERE block_hash NOT IN (SELECT block_hash FROM chain_blocks)
