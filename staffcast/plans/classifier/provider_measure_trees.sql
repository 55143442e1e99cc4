-- uses: tree_leaves
SELECT feature AS measure, * EXCLUDE (sample, feature, label)
FROM tree_leaves
WHERE sample = 'measures'
