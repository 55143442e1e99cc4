-- uses: monthly_targets
SELECT *, lag(target, 1) OVER w AS target_30, lag(target, 2) OVER w AS target_60,
       lag(target, 3) OVER w AS target_90
FROM monthly_targets
WHERE post_pd <= 201910
WINDOW w AS (PARTITION BY dept ORDER BY post_pd)
