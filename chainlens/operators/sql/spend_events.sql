SELECT unnest(inputs) AS address, block_time, 'spend' AS direction FROM chain_tx
