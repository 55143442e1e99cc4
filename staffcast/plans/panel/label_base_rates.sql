-- uses: label_values
SELECT label, count(*) FILTER (label_value = 1) AS positives,
       count(*) FILTER (label_value = 0) AS negatives,
       count(*) FILTER (label_value IS NULL) AS missing, avg(label_value) AS base_rate
FROM label_values
GROUP BY label
