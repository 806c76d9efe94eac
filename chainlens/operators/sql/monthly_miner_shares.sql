WITH mined AS (
    SELECT DISTINCT tx_hash, block_hash, CAST(date_trunc('month', timezone('UTC', block_time)) AS DATE) AS month,
           outputs[list_position(output_values, list_max(output_values))] AS miner
    FROM chain_tx WHERE is_coinbase
)
SELECT month, miner, count(*) AS blocks,
       count(*) / (SELECT count(*) FROM mined o WHERE o.month = m.month) AS share
FROM mined m GROUP BY month, miner
