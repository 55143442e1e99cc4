-- uses: training_measures
WITH counts AS (
    SELECT value, sum(target) AS positives, sum(1 - target) AS negatives
    FROM training_measures WHERE measure = 'percentage_completed_slots_available' GROUP BY value
)
SELECT row_number() OVER down AS point_no, value AS threshold,
       (sum(positives) OVER down)::BIGINT AS true_positives,
       (sum(negatives) OVER down)::BIGINT AS false_positives,
       true_positives / nullif(sum(positives) OVER (), 0) AS tpr,
       false_positives / nullif(sum(negatives) OVER (), 0) AS fpr
FROM counts
WINDOW down AS (ORDER BY value DESC)
