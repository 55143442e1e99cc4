SELECT dept, strftime(date_created, '%Y%m')::INT AS post_pd, 1 AS target,
       count(DISTINCT request_id) AS n_requests, count(replacement) AS replacement_counts
FROM hiring_requests
WHERE dept IS NOT NULL AND date_created IS NOT NULL
GROUP BY ALL
