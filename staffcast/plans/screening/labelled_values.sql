-- One row per feature, label and department-month that has both.
-- uses: feature_values, label_values
SELECT feature, label, dept, post_pd, value, label_value
FROM feature_values JOIN label_values USING (dept, post_pd)
WHERE value IS NOT NULL AND label_value IS NOT NULL
