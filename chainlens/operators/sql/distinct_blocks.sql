SELECT DISTINCT ON (block_hash) * FROM chain_blocks
