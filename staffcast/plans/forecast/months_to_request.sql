-- uses: engineer_features
WITH months AS (
    SELECT feature, mav_3_trend, lag(mav_3_trend) OVER w AS earlier_trend,
           post_pd // 100 * 12 + post_pd % 100 AS month,
           min(month) FILTER (target = 1) OVER (
               w ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) - month AS wait
    FROM engineer_features WINDOW w AS (PARTITION BY dept, feature ORDER BY post_pd)
)
SELECT feature AS base_feature, mav_3_trend AS direction, count(*) AS crossings,
       count(wait) AS followed, avg(wait) AS mean_wait, median(wait) AS median_wait
FROM months
WHERE mav_3_trend NOT IN (0, earlier_trend)
GROUP BY ALL
