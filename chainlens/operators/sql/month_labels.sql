SELECT month,
       CAST(year(month) AS VARCHAR) || '-' || CAST(month(month) - 1 AS VARCHAR) AS key_zero_based,
       CAST(year(month) AS VARCHAR) || '-' || CAST(month(month) AS VARCHAR) AS key,
       strftime(month, '%m %Y') AS label, blocks
FROM (SELECT CAST(date_trunc('month', timezone('UTC', block_time)) AS DATE) AS month, count(*) AS blocks FROM chain_blocks GROUP BY 1)
