-- One row per department-month and horizon whose outcome is known, with the request rate so far.
-- uses: forecast_labels
SELECT dept, post_pd, rate, label[6:]::INT AS horizon, outcome
FROM (SELECT *, avg(target) OVER (PARTITION BY dept ORDER BY post_pd) AS rate FROM forecast_labels)
UNPIVOT (outcome FOR label IN (lead_30, lead_60, lead_90))
