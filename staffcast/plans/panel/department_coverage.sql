-- uses: filled_panel
SELECT dept, sum(target)::BIGINT AS positive_months,
       count(*) FILTER (gap IS NULL) AS data_months,
       count(DISTINCT round(value, 6)) AS distinct_counts,
       CASE WHEN dept IN (SELECT dept FROM department_lists WHERE list_name = 'excluded')
            THEN 'excluded' WHEN data_months = 0 THEN 'no_data' ELSE 'kept' END AS status
FROM filled_panel
WHERE feature = 'post_pd_count'
GROUP BY dept
