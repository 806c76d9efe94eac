SELECT CAST(date_trunc('month', timezone('UTC', block_time)) AS DATE) AS month,
       count(*) AS coinbase_transactions,
       CAST(sum(CAST(value_sat AS DECIMAL(38,0))) AS DECIMAL(38,0)) * CAST(0.00000001 AS DECIMAL(9,8)) AS issued_btc
FROM chain_tx WHERE is_coinbase GROUP BY 1
