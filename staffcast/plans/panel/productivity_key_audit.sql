-- uses: panel_departments
SELECT dept_name AS dept, post_pd, count(*) AS n_rows,
       count(DISTINCT provider_number) AS n_providers,
       count(provider_number) - n_providers AS n_surplus,
       CASE WHEN dept_name IS NULL THEN 'no_dept'
            WHEN regexp_full_match(post_pd::TEXT, '\d{4}(0[1-9]|1[0-2])') IS NOT TRUE
            THEN 'bad_period'
            WHEN post_pd NOT BETWEEN 201701 AND 201910 THEN 'outside_calendar'
            WHEN dept_name NOT IN (SELECT dept FROM panel_departments) THEN 'unknown_dept'
            ELSE 'in_panel' END AS status
FROM provider_productivity
GROUP BY dept_name, post_pd
