SELECT (SELECT count(*) FROM chain_blocks) AS blocks, (SELECT count(*) FROM chain_tx) AS transactions
