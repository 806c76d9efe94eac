SELECT tx_hash, block_hash, block_time, value_sat, size_bytes, is_coinbase, inputs, outputs, output_values
FROM (SELECT *, row_number() OVER (PARTITION BY tx_hash ORDER BY block_time, block_hash) AS rn FROM chain_tx)
WHERE rn = 1
