-- uses: engineer_features
SELECT dept, post_pd, target, value AS fte, total, mav_3, mav_3_vs_total, mav_3_trend
FROM engineer_features
WHERE feature = 'provider_clinical_fte_sum'
