-- One row per department-month and engineered feature, rounded to six decimals.
-- uses: engineer_features
SELECT dept, post_pd, feature AS base_feature,
       feature || if(series = 'value', '', '_' || series) AS feature,
       floor(x * 1e6 + 0.501) / 1e6 AS value
FROM (SELECT dept, post_pd, feature, COLUMNS('^(value|total|mav_)')::DOUBLE FROM engineer_features)
UNPIVOT INCLUDE NULLS (x FOR series IN (COLUMNS('^(value|total|mav_)')))
