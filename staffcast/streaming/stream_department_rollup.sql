-- uses: measure_values
SELECT dept, post_pd, measure, count(*) AS n_rows, avg(value) AS mean,
       coalesce(sum(value), 0) AS sum, min(value) AS min, max(value) AS max,
       stddev_samp(value) AS std
FROM measure_values
WHERE dept IS NOT NULL AND post_pd IS NOT NULL
GROUP BY ALL
