WITH tagged AS (
    SELECT CAST(date_trunc('month', timezone('UTC', block_time)) AS DATE) AS month, 1 AS b, 0 AS t, NULL::BIGINT AS v FROM chain_blocks
    UNION ALL
    SELECT CAST(date_trunc('month', timezone('UTC', block_time)) AS DATE) AS month, 0 AS b, 1 AS t, value_sat AS v FROM chain_tx
),
monthly AS (
    SELECT month, CAST(sum(b) AS BIGINT) AS blocks, CAST(sum(t) AS BIGINT) AS transactions,
           CAST(coalesce(sum(CAST(v AS DECIMAL(38,0))), 0) AS DECIMAL(38,0))
               * CAST(0.00000001 AS DECIMAL(9,8)) AS volume_btc
    FROM tagged GROUP BY month
)
SELECT month, blocks, transactions, volume_btc FROM monthly
WHERE month < (SELECT CAST(date_trunc('month', timezone('UTC', max(block_time))) AS DATE) FROM chain_blocks)
