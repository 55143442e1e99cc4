-- uses: labelled_values, feature_label_pairs
WITH ranked AS (
    SELECT *, (rank() OVER w + count(*) OVER w) / 2 AS mid_rank
    FROM labelled_values WINDOW w AS (PARTITION BY feature, label ORDER BY value)
), summary AS (
    SELECT feature, label, count(*) AS n, sum(label_value) AS p,
           (sum(mid_rank * label_value) - p * (p + 1) / 2) / (p * (n - p)) AS auc,
           avg(value) FILTER (label_value = 1) - avg(value) FILTER (label_value = 0) AS gap
    FROM ranked GROUP BY feature, label
)
SELECT feature, label, coalesce(n, 0) AS n, coalesce(p, 0)::BIGINT AS positives,
       if(abs(gap) <= 1e-9, 0, sign(gap))::INT AS direction,
       CASE direction WHEN 1 THEN auc WHEN 0 THEN 0.5 WHEN -1 THEN 1 - auc END AS lm_auc
FROM feature_label_pairs LEFT JOIN summary USING (feature, label)
