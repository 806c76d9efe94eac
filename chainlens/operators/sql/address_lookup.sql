WITH outs AS (SELECT DISTINCT * FROM coin_outputs),
wanted AS (
    SELECT address FROM outs WHERE address IS NOT NULL GROUP BY address ORDER BY max(value_sat) DESC, address LIMIT 10
),
spends AS (SELECT DISTINCT tx_hash, prev_tx_hash, prev_index FROM coin_inputs),
times AS (
    SELECT tx_hash, min(block_time) AS block_time
    FROM (SELECT tx_hash, block_time FROM outs UNION ALL SELECT tx_hash, block_time FROM coin_inputs) GROUP BY tx_hash
),
moved AS (
    SELECT address, tx_hash, value_sat AS received, 0 AS spent FROM outs
    UNION ALL SELECT o.address, s.tx_hash, 0, o.value_sat FROM spends s
        JOIN outs o ON o.tx_hash = s.prev_tx_hash AND o.output_index = s.prev_index
)
SELECT address, tx_hash, block_time, CAST(sum(received) AS BIGINT) AS received_sat, CAST(sum(spent) AS BIGINT) AS spent_sat
FROM moved JOIN wanted USING (address) JOIN times USING (tx_hash) GROUP BY ALL
