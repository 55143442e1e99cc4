-- uses: monthly_targets, clean_productivity
SELECT dept, post_pd, target, found IS NOT NULL AS matched,
       providers.* EXCLUDE (dept, post_pd, loaded_at, found)
FROM monthly_targets
LEFT JOIN (SELECT *, true AS found FROM clean_productivity) AS providers USING (dept, post_pd)
