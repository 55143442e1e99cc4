-- One row per label and department-month that gets features.
-- uses: horizon_labels, department_coverage
SELECT *
FROM horizon_labels
UNPIVOT INCLUDE NULLS (label_value FOR label IN (target, target_30, target_60, target_90))
WHERE dept IN (SELECT dept FROM department_coverage WHERE status = 'kept')
