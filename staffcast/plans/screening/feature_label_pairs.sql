-- uses: feature_values
SELECT *, unnest(['target', 'target_30', 'target_60', 'target_90']) AS label
FROM (SELECT DISTINCT base_feature, feature FROM feature_values)
