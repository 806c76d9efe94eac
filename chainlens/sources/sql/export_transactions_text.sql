SELECT CAST(date_trunc('month', timezone('UTC', block_time)) AS DATE) AS month,
       concat_ws(',', tx_hash, block_hash, strftime(timezone('UTC', block_time), '%a %b %d %H:%M:%S UTC %Y'),
                 CAST(value_sat AS VARCHAR), CAST(size_bytes AS VARCHAR), CAST(is_coinbase AS VARCHAR),
                 array_to_string(list_transform(inputs, lambda x: coalesce(x, 'null')), ':'),
                 array_to_string(list_transform(outputs, lambda x: coalesce(x, 'null')), ':'),
                 array_to_string(list_transform(output_values, lambda x: coalesce(CAST(x AS VARCHAR), 'null')), ':')) AS line
FROM chain_tx
