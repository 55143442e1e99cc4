-- uses: tree_leaves, labelled_values, feature_label_pairs
WITH ranked AS (
    SELECT feature, label, label_value, post_pd < 201901 AS train,
           if(probability IS NULL, NULL, (rank() OVER w + count(*) OVER w) / 2) AS mid_rank
    FROM labelled_values
    LEFT JOIN (SELECT * FROM tree_leaves WHERE sample = 'early') USING (feature, label)
    WHERE (value <= lower_bound + 1e-7 OR value > upper_bound + 1e-7) IS NOT TRUE
    WINDOW w AS (PARTITION BY feature, label, post_pd < 201901 ORDER BY probability)
), sides AS (
    SELECT feature, label, train, count(*) AS n, sum(label_value) AS p,
           (sum(mid_rank * label_value) - p * (p + 1) / 2) / nullif(p * (n - p), 0) AS auc
    FROM ranked GROUP BY feature, label, train
)
SELECT feature, label,
       max(if(train, n, 0)) AS n_train, max(if(NOT train, n, 0)) AS n_test,
       max(auc) FILTER (train) AS train_auc, max(auc) FILTER (NOT train) AS test_auc
FROM feature_label_pairs LEFT JOIN sides USING (feature, label)
GROUP BY feature, label
