-- uses: training_measures
WITH ranked AS (
    SELECT *, (rank() OVER w + count(*) OVER w) / 2 AS mid_rank
    FROM training_measures WINDOW w AS (PARTITION BY measure ORDER BY value)
)
SELECT measure, count(*) FILTER (target = 1) AS positives, count(*) - positives AS negatives,
       (sum(mid_rank * target) - positives * (positives + 1) / 2)
           / nullif(positives * negatives, 0) AS auc
FROM ranked
GROUP BY measure
