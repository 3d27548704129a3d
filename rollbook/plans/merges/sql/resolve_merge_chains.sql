SELECT * FROM merge_chains
