-- uses: training_measures
WITH decisions AS (
    SELECT target, percent::INT AS threshold_percent, value > percent / 100 AS says_one
    FROM (SELECT *, unnest(range(5, 100, 5)) AS percent
          FROM training_measures WHERE measure = 'percentage_completed_slots_available')
)
SELECT threshold_percent,
       count(*) FILTER (says_one AND target = 1) AS tp,
       count(*) FILTER (says_one AND target = 0) AS fp,
       count(*) FILTER (NOT says_one AND target = 1) AS fn,
       count(*) FILTER (NOT says_one AND target = 0) AS tn,
       tp / greatest(tp + fp, 1) AS precision, tp / greatest(tp + fn, 1) AS recall,
       2 * tp / greatest(2 * tp + fp + fn, 1) AS f1
FROM decisions
GROUP BY threshold_percent
