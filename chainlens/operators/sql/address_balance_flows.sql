WITH outs AS (SELECT DISTINCT * FROM coin_outputs),
ins AS (SELECT DISTINCT * FROM coin_inputs),
spent AS (SELECT prev_tx_hash, prev_index, min(block_time) AS spent_time FROM ins GROUP BY ALL),
coins AS (
    SELECT o.*, s.spent_time FROM outs o
    LEFT JOIN spent s ON s.prev_tx_hash = o.tx_hash AND s.prev_index = o.output_index
)
, flows AS (
    SELECT block_time AS t, address, value_sat AS received, 0 AS spent FROM coins
    UNION ALL
    SELECT spent_time, address, 0, value_sat FROM coins WHERE spent_time IS NOT NULL
),
monthly AS (
    SELECT CAST(date_trunc('month', timezone('UTC', t)) AS DATE) AS month,
           CASE WHEN address LIKE '1%' THEN 'p2pkh' WHEN address LIKE '3%' THEN 'p2sh' ELSE 'other' END AS address_class,
           sum(received) AS received, sum(spent) AS spent
    FROM flows GROUP BY 1, 2
)
SELECT month, address_class, CAST(received AS DECIMAL(30, 0)) * CAST(0.00000001 AS DECIMAL(8, 8)) AS received_btc,
       CAST(spent AS DECIMAL(30, 0)) * CAST(0.00000001 AS DECIMAL(8, 8)) AS spent_btc,
       CAST(sum(received - spent) OVER (PARTITION BY address_class ORDER BY month) AS DECIMAL(30, 0)) * CAST(0.00000001 AS DECIMAL(8, 8)) AS balance_btc
FROM monthly
