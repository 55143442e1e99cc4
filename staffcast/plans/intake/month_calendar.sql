SELECT month::INT AS post_pd, requests.*, productivity.*, month <= 201910 AS in_panel
FROM range(201701, 201913) AS months(month),
     LATERAL (SELECT count(*) AS n_requests, count(DISTINCT dept) AS asking_departments
              FROM hiring_requests WHERE strftime(date_created, '%Y%m') = month::TEXT) AS requests,
     LATERAL (SELECT count(*) AS n_rows, count(DISTINCT dept_name) AS reporting_departments
              FROM provider_productivity WHERE post_pd = month) AS productivity
WHERE month % 100 BETWEEN 1 AND 12
