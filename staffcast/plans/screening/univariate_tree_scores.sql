-- uses: univariate_tree_leaves, feature_label_pairs
WITH ranked AS (
    SELECT *, n - positives AS negatives, least(greatest(probability, 1e-15), 1 - 1e-15) AS p,
           sum(negatives) OVER (PARTITION BY feature, label ORDER BY probability)
               - sum(negatives) OVER (PARTITION BY feature, label, probability) / 2 AS beaten
    FROM univariate_tree_leaves
)
SELECT feature, label, sum(positives * beaten) / (sum(positives) * sum(negatives)) AS tree_auc,
       -sum(positives * ln(p) + negatives * ln(1 - p)) / sum(n) AS tree_logloss,
       min(probability) AS min_prob_tree, max(probability) AS max_prob_tree
FROM feature_label_pairs LEFT JOIN ranked USING (feature, label)
GROUP BY feature, label
