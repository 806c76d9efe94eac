WITH outs AS (SELECT DISTINCT * FROM coin_outputs),
ins AS (SELECT DISTINCT * FROM coin_inputs),
spent AS (SELECT prev_tx_hash, prev_index, min(block_time) AS spent_time FROM ins GROUP BY ALL),
coins AS (
    SELECT o.*, s.spent_time FROM outs o
    LEFT JOIN spent s ON s.prev_tx_hash = o.tx_hash AND s.prev_index = o.output_index
)
SELECT address, CAST(sum(value_sat) AS BIGINT) AS received_sat,
       CAST(coalesce(sum(value_sat) FILTER (spent_time IS NULL), 0) AS BIGINT) AS balance_sat,
       count(*) FILTER (spent_time IS NULL) AS unspent_outputs
FROM coins WHERE address IS NOT NULL GROUP BY address
