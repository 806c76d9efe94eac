WITH outs AS (SELECT DISTINCT * FROM coin_outputs),
ins AS (SELECT DISTINCT * FROM coin_inputs),
taken AS (
    SELECT n.tx_hash, CASE WHEN count(*) = count(o.tx_hash) THEN CAST(sum(o.value_sat) AS BIGINT) END AS input_sat
    FROM (SELECT DISTINCT tx_hash, prev_tx_hash, prev_index FROM ins) n
    LEFT JOIN outs o ON o.tx_hash = n.prev_tx_hash AND o.output_index = n.prev_index
    GROUP BY n.tx_hash
),
given AS (SELECT tx_hash, CAST(sum(value_sat) AS BIGINT) AS output_sat FROM outs GROUP BY tx_hash),
fees AS (
    SELECT tx_hash, input_sat, coalesce(output_sat, 0) AS output_sat, input_sat - coalesce(output_sat, 0) AS fee_sat
    FROM taken LEFT JOIN given USING (tx_hash)
)
SELECT tx_hash, 'unknown_output' AS rule FROM fees WHERE input_sat IS NULL
UNION ALL SELECT tx_hash, 'overspend' FROM fees WHERE fee_sat < 0
UNION ALL SELECT DISTINCT a.tx_hash, 'double_spend' FROM ins a JOIN ins b
    ON a.prev_tx_hash = b.prev_tx_hash AND a.prev_index = b.prev_index
    AND (a.tx_hash <> b.tx_hash OR a.input_index <> b.input_index)
