-- uses: label_values
SELECT label, dept, post_pd, label_value,
       (ntile(5) OVER (PARTITION BY label, label_value ORDER BY dept, post_pd) - 1)::INT AS fold
FROM label_values
WHERE label_value IS NOT NULL
