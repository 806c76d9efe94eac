SELECT CAST(date_trunc('month', timezone('UTC', block_time)) AS DATE) AS month,
       count(*) AS transactions, CAST(sum(size_bytes) AS BIGINT) AS total_bytes,
       avg(size_bytes) AS avg_size_bytes, avg(len(inputs)) AS avg_inputs, avg(len(outputs)) AS avg_outputs
FROM chain_tx GROUP BY 1
