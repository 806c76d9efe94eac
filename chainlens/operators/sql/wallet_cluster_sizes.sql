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
clusters AS (SELECT address, min(label) AS cluster FROM reach GROUP BY address)
SELECT cluster_size, count(*) AS clusters
FROM (SELECT cluster, count(*) AS cluster_size FROM clusters GROUP BY cluster)
GROUP BY cluster_size
