WITH outs AS (SELECT DISTINCT * FROM coin_outputs WHERE address IS NOT NULL AND value_sat > 0),
spent AS (SELECT prev_tx_hash, prev_index, min(block_time) AS spent_time FROM coin_inputs GROUP BY ALL),
receipts AS (
    SELECT address, block_time, value_sat,
           sum(value_sat) OVER (PARTITION BY address ORDER BY block_time, tx_hash, output_index) AS upto
    FROM outs
),
payments AS (
    SELECT address, spent_time, value_sat,
           sum(value_sat) OVER (PARTITION BY address ORDER BY spent_time, tx_hash, output_index) AS upto
    FROM outs JOIN spent ON prev_tx_hash = tx_hash AND prev_index = output_index
),
lots AS (
    SELECT r.address, year(p.spent_time) AS year, epoch(p.spent_time) - epoch(r.block_time) AS held,
           least(r.upto, p.upto) - greatest(r.upto - r.value_sat, p.upto - p.value_sat) AS sat
    FROM receipts r JOIN payments p
        ON r.address = p.address AND r.upto > p.upto - p.value_sat AND p.upto > r.upto - r.value_sat
)
SELECT address, CAST(year AS INTEGER) AS year, CAST(sum(sat) AS BIGINT) AS spent_sat,
       CAST(coalesce(sum(sat) FILTER (held > 365 * 86400), 0) AS BIGINT) AS long_term_sat,
       CAST(sum(sat * CAST(held AS HUGEINT)) AS DOUBLE) / CAST(sum(sat) AS DOUBLE) AS avg_hold_s
FROM lots GROUP BY address, year
