SELECT unnest(outputs) AS address, block_time, 'receive' AS direction FROM chain_tx
