-- uses: monthly_targets
SELECT *, lead(target, 1) OVER w AS lead_30, lead(target, 2) OVER w AS lead_60,
       lead(target, 3) OVER w AS lead_90
FROM monthly_targets
WHERE post_pd <= 201910
WINDOW w AS (PARTITION BY dept ORDER BY post_pd)
