SELECT DISTINCT dept, strftime(date_created, '%Y%m') AS post_pd, 1 AS target
FROM hiring_requests
WHERE dept IS NOT NULL
