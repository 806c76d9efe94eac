WITH RECURSIVE spends AS (SELECT DISTINCT tx_hash, prev_tx_hash, prev_index FROM coin_inputs),
sources AS (
    SELECT DISTINCT a.tx_hash FROM spends a JOIN spends b
        ON a.prev_tx_hash = b.prev_tx_hash AND a.prev_index = b.prev_index AND a.tx_hash <> b.tx_hash
),
reached(tx_hash, hops) AS (
    SELECT tx_hash, 0 FROM sources
    UNION
    SELECT s.tx_hash, r.hops + 1 FROM reached r JOIN spends s ON s.prev_tx_hash = r.tx_hash
)
SELECT tx_hash, CAST(min(hops) AS BIGINT) AS hops FROM reached GROUP BY tx_hash
