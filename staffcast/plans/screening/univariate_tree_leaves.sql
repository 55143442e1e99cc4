-- uses: tree_leaves
SELECT * EXCLUDE (sample) FROM tree_leaves WHERE sample = 'all'
