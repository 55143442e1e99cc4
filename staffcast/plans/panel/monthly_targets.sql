-- Every panel department in every month of 2017 to 2019.
-- uses: panel_departments, request_labels
WITH spine AS (
    SELECT dept, unnest([p FOR p IN range(201701, 201913) IF p % 100 BETWEEN 1 AND 12]) AS month
    FROM panel_departments
)
SELECT spine.dept, month::INT AS post_pd, coalesce(target, 0) AS target
FROM spine LEFT JOIN request_labels AS r ON spine.dept = r.dept AND month = r.post_pd::INT
