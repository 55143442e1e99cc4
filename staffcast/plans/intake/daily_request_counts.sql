SELECT date_created::DATE AS request_date, dept,
       strftime(date_created, '%Y') AS year, strftime(date_created, '%m') AS month,
       count(replacement) AS replacement_counts
FROM hiring_requests
GROUP BY ALL
