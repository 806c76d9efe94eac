WITH RECURSIVE outs AS (SELECT DISTINCT * FROM coin_outputs),
ins AS (SELECT DISTINCT * FROM coin_inputs),
spenders AS (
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
payers AS (SELECT DISTINCT tx_hash, wallet AS payer FROM spenders JOIN wallets USING (address))
SELECT payer, wallet AS payee, count(DISTINCT tx_hash) AS transactions, CAST(sum(value_sat) AS BIGINT) AS value_sat
FROM outs JOIN payers USING (tx_hash) JOIN wallets USING (address) WHERE wallet <> payer GROUP BY ALL
