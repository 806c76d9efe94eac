WITH outs AS (SELECT DISTINCT * FROM coin_outputs),
ins AS (SELECT DISTINCT * FROM coin_inputs),
spent AS (SELECT prev_tx_hash, prev_index, min(block_time) AS spent_time FROM ins GROUP BY ALL),
coins AS (
    SELECT o.*, s.spent_time FROM outs o
    LEFT JOIN spent s ON s.prev_tx_hash = o.tx_hash AND s.prev_index = o.output_index
)
SELECT CAST(date_trunc('month', timezone('UTC', spent_time)) AS DATE) AS month,
       CAST(sum(value_sat) AS DECIMAL(30, 0)) * CAST(0.00000001 AS DECIMAL(8, 8)) AS spent_btc,
       sum(CAST(value_sat AS DOUBLE) * (epoch(spent_time) - epoch(block_time))) / 1e8 / 86400 AS coin_days,
       CASE WHEN sum(value_sat) <> 0 THEN
           sum(CAST(value_sat AS DOUBLE) * (epoch(spent_time) - epoch(block_time))) / sum(value_sat) END AS avg_hold_s
FROM coins WHERE spent_time IS NOT NULL GROUP BY 1
