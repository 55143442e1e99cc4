-- uses: feature_auc, feature_label_pairs
WITH best AS (
    SELECT label, base_feature, feature, direction, lm_auc
    FROM feature_auc JOIN feature_label_pairs USING (feature, label)
    WHERE lm_auc IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY label, base_feature ORDER BY round(lm_auc, 9) DESC, feature)
)
SELECT *, (row_number() OVER (
    PARTITION BY label ORDER BY round(lm_auc, 9) DESC, base_feature))::INT AS rank_no
FROM best
