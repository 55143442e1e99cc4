-- Every cell of the panel after interpolation; `gap` is null for an observed one.
-- uses: features_long
WITH numbered AS (
    SELECT *, post_pd // 100 * 12 + post_pd % 100 AS month, if(value IS NULL, NULL, month) AS seen
    FROM features_long
), neighbours AS (
    SELECT *,
           last_value(value IGNORE NULLS) OVER back AS p, month - max(seen) OVER back AS a,
           last_value(value IGNORE NULLS) OVER ahead AS n, min(seen) OVER ahead - month AS b
    FROM numbered
    WINDOW back AS (PARTITION BY dept, feature ORDER BY post_pd),
           ahead AS (PARTITION BY dept, feature ORDER BY post_pd DESC)
)
SELECT dept, post_pd, feature, target, target_30, target_60, target_90,
       CASE WHEN value IS NOT NULL THEN NULL
            WHEN p IS NOT NULL AND n IS NOT NULL THEN 'inner'
            WHEN p IS NOT NULL THEN 'trailing'
            WHEN n IS NOT NULL THEN 'leading'
            ELSE 'empty' END AS gap,
       if(gap = 'inner', p + (n - p) * a / (a + b), p) AS value
FROM neighbours
