WITH RECURSIVE outs AS (SELECT DISTINCT * FROM coin_outputs),
ins AS (SELECT DISTINCT * FROM coin_inputs),
spent AS (SELECT prev_tx_hash, prev_index, min(block_time) AS spent_time FROM ins GROUP BY ALL),
coins AS (
    SELECT o.*, s.spent_time FROM outs o
    LEFT JOIN spent s ON s.prev_tx_hash = o.tx_hash AND s.prev_index = o.output_index
)
, spenders AS (
    SELECT DISTINCT i.tx_hash, o.address FROM ins i
    JOIN outs o ON o.tx_hash = i.prev_tx_hash AND o.output_index = i.prev_index WHERE o.address IS NOT NULL
),
links AS (
    SELECT DISTINCT address AS a, b FROM spenders JOIN
        (SELECT tx_hash, min(address) AS b FROM spenders GROUP BY tx_hash) USING (tx_hash) WHERE address <> b
),
edges AS (SELECT a AS u, b AS v FROM links UNION SELECT b, a FROM links),
reach(address, label) AS (
    SELECT DISTINCT address, address FROM outs WHERE address IS NOT NULL
    UNION
    SELECT e.v, r.label FROM reach r JOIN edges e ON e.u = r.address
),
wallets AS (SELECT address, min(label) AS wallet FROM reach GROUP BY address),
held AS (
    SELECT wallet, count(DISTINCT address) AS addresses,
           CAST(coalesce(sum(value_sat) FILTER (spent_time IS NULL), 0) AS BIGINT) AS balance_sat
    FROM coins JOIN wallets USING (address) GROUP BY wallet
)
SELECT wallet, addresses, balance_sat, CAST(balance_sat AS DOUBLE) / nullif((SELECT sum(balance_sat) FROM held), 0) AS share
FROM held
