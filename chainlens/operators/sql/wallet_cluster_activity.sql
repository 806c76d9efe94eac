-- Reachability of every node, for checking small ledgers: the work grows with the square of the cluster size.
WITH RECURSIVE spent AS (
    SELECT list_distinct(list_filter(inputs, lambda a: a IS NOT NULL)) AS ins
    FROM chain_tx WHERE NOT is_coinbase
),
nodes AS (SELECT DISTINCT unnest(ins) AS address FROM spent),
links AS (
    SELECT DISTINCT a, list_min(ins) AS b FROM (SELECT ins, unnest(ins) AS a FROM spent) WHERE a <> list_min(ins)
),
edges AS (SELECT a AS u, b AS v FROM links UNION SELECT b, a FROM links),
reach(address, label) AS (
    SELECT address, address FROM nodes
    UNION
    SELECT e.v, r.label FROM reach r JOIN edges e ON e.u = r.address
),
clusters AS (SELECT address, min(label) AS cluster FROM reach GROUP BY address),
sent AS (
    SELECT CAST(date_trunc('month', timezone('UTC', block_time)) AS DATE) AS month, value_sat, is_coinbase,
           list_min(list_filter(inputs, lambda a: a IS NOT NULL)) AS address
    FROM chain_tx
),
totals AS (SELECT month, sum(value_sat) AS month_sat FROM sent GROUP BY month),
active AS (
    SELECT month, cluster, count(*) AS transactions, sum(value_sat) AS sat
    FROM sent JOIN clusters USING (address) WHERE NOT is_coinbase GROUP BY month, cluster
)
SELECT month, cluster, count(*) OVER (PARTITION BY month) AS active_wallets, transactions,
       CAST(sat AS DECIMAL(30, 0)) * CAST(0.00000001 AS DECIMAL(8, 8)) AS volume_btc,
       CASE WHEN month_sat <> 0 THEN CAST(sat AS DOUBLE) / month_sat END AS volume_share
FROM active JOIN totals USING (month)
