-- uses: build_panel
SELECT dept, post_pd, target, target_30, target_60, target_90
FROM build_panel
WHERE dept = (SELECT dept FROM build_panel GROUP BY dept
              ORDER BY coalesce(sum(post_pd_count), 0) DESC, dept LIMIT 1)
