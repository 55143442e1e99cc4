-- uses: horizon_labels, department_rollup, department_flag_rates
SELECT *
FROM horizon_labels
LEFT JOIN department_rollup USING (dept, post_pd)
LEFT JOIN department_flag_rates USING (dept, post_pd)
