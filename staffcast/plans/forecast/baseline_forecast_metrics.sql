-- uses: lead_outcomes
WITH ranked AS (
    SELECT *, if(post_pd < 201901, 'train', 'test') AS split,
           (rank() OVER w + count(*) OVER w) / 2 AS mid_rank
    FROM lead_outcomes WINDOW w AS (PARTITION BY horizon, post_pd < 201901 ORDER BY rate)
)
SELECT horizon, split, count(*) AS n, sum(outcome)::BIGINT AS positives,
       (sum(mid_rank * outcome) - positives * (positives + 1) / 2)
           / nullif(positives * (n - positives), 0) AS auc,
       -avg(ln(greatest(if(outcome = 1, rate, 1 - rate), 1e-15))) AS logloss,
       min(rate) AS min_prob, max(rate) AS max_prob
FROM ranked
GROUP BY horizon, split
