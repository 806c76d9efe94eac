WITH outs AS (SELECT DISTINCT * FROM coin_outputs),
ins AS (SELECT DISTINCT * FROM coin_inputs),
spent AS (SELECT prev_tx_hash, prev_index, min(block_time) AS spent_time FROM ins GROUP BY ALL),
coins AS (
    SELECT o.*, s.spent_time FROM outs o
    LEFT JOIN spent s ON s.prev_tx_hash = o.tx_hash AND s.prev_index = o.output_index
),
months AS (
    SELECT CAST(unnest(generate_series(date_trunc('month', min(timezone('UTC', block_time))),
                                       date_trunc('month', max(timezone('UTC', block_time))), INTERVAL 1 MONTH)) AS DATE) AS month
    FROM outs
),
ends AS (SELECT month, epoch(month + INTERVAL 1 MONTH) AS month_end FROM months),
held AS (
    SELECT month, CAST(floor((month_end - epoch(block_time)) / (365 * 86400)) AS INTEGER) AS age_years, sum(value_sat) AS sat
    FROM ends JOIN coins ON epoch(block_time) < month_end AND (spent_time IS NULL OR epoch(spent_time) >= month_end)
    GROUP BY ALL
)
SELECT month, age_years, CAST(sat AS DECIMAL(30, 0)) * CAST(0.00000001 AS DECIMAL(8, 8)) AS value_btc,
       sat / nullif(sum(sat) OVER (PARTITION BY month), 0) AS share
FROM held
