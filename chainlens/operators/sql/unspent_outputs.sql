WITH outs AS (SELECT DISTINCT * FROM coin_outputs),
ins AS (SELECT DISTINCT * FROM coin_inputs),
spent AS (SELECT prev_tx_hash, prev_index, min(block_time) AS spent_time FROM ins GROUP BY ALL),
coins AS (
    SELECT o.*, s.spent_time FROM outs o
    LEFT JOIN spent s ON s.prev_tx_hash = o.tx_hash AND s.prev_index = o.output_index
)
SELECT tx_hash, output_index, block_time, address, value_sat FROM coins WHERE spent_time IS NULL
