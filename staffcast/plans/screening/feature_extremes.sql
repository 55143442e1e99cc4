-- uses: feature_values
WITH ends AS (
    SELECT feature, min((value, dept, post_pd)) AS low, min((-value, dept, post_pd)) AS high
    FROM feature_values WHERE value IS NOT NULL GROUP BY feature
)
SELECT feature, low[1] AS min_value, low[2] AS min_dept, low[3] AS min_post_pd,
       -high[1] AS max_value, high[2] AS max_dept, high[3] AS max_post_pd
FROM ends
