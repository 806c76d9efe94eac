WITH outputs AS (
    SELECT CAST(date_trunc('month', timezone('UTC', block_time)) AS DATE) AS month,
           unnest(outputs) AS address
    FROM chain_tx
),
counts AS (
    SELECT month,
           count(*) FILTER (WHERE left(address, 1) = '1') AS p2pkh_outputs,
           count(*) FILTER (WHERE left(address, 1) = '3') AS p2sh_outputs,
           count(*) FILTER (WHERE address IS NULL OR left(address, 1) NOT IN ('1', '3')) AS other_outputs
    FROM outputs GROUP BY month
)
SELECT month, p2pkh_outputs, p2sh_outputs, other_outputs,
       CAST(p2sh_outputs AS DOUBLE) / nullif(p2pkh_outputs + p2sh_outputs, 0) AS p2sh_share
FROM counts
