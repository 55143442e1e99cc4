-- The score frame of each sample. The normal tail is Abramowitz and Stegun's formula 26.2.17.
-- uses: treatment_rows, level_codes
WITH measures AS (
    SELECT sample, target, measure, value, avg(value) OVER w AS mean,
           bool_or(value IS NULL) OVER w AS incomplete
    FROM treatment_rows
    UNPIVOT INCLUDE NULLS (value FOR measure IN (COLUMNS('fte$|wrvus$|appts|slots')))
    WINDOW w AS (PARTITION BY sample, measure)
), out_of_fold AS (
    SELECT sample, target,
           (sum(target) OVER everything - sum(target) OVER fold)
               / nullif(count(*) OVER everything - count(*) OVER fold, 0) AS p,
           (sum(target) OVER level - sum(target) OVER cell + p)
               / (count(*) OVER level - count(*) OVER cell + 1) AS q,
           count(*) OVER level / count(*) OVER everything AS prevalence
    FROM treatment_rows
    WINDOW everything AS (PARTITION BY sample), fold AS (PARTITION BY sample, fold),
           level AS (PARTITION BY sample, provider_type),
           cell AS (PARTITION BY sample, provider_type, fold)
), variables AS (
    SELECT sample, target, measure AS variable, 'clean_copy' AS treatment,
           coalesce(value, mean, 0) AS x
    FROM measures
    UNION ALL
    SELECT sample, target, measure || '_is_bad', 'missing_indicator', (value IS NULL)::INT
    FROM measures WHERE incomplete
    UNION ALL
    SELECT sample, target, indicator, 'indicator_code',
           (r.provider_type IS NOT DISTINCT FROM level_codes.provider_type)::INT
    FROM treatment_rows AS r JOIN level_codes USING (sample) WHERE indicator IS NOT NULL
    UNION ALL
    SELECT sample, target, 'provider_type_prevalence_code', 'prevalence_code', prevalence
    FROM out_of_fold
    UNION ALL
    SELECT sample, target, 'provider_type_logit_code', 'logit_code',
           if(p > 0 AND p < 1, ln(q / (1 - q)) - ln(p / (1 - p)), 0)
    FROM out_of_fold
), measured AS (
    SELECT sample, variable, treatment, max(x) - min(x) > 1e-9 AS has_range,
           if(has_range AND min(target) < max(target), corr(x, target), NULL) AS correlation,
           correlation * sqrt(count(*)) AS z
    FROM variables GROUP BY sample, variable, treatment
), tested AS (
    SELECT *, 1 / (count(DISTINCT treatment) OVER (PARTITION BY sample)
                   * count(*) OVER (PARTITION BY sample, treatment)) AS threshold,
           1 / (1 + 0.2316419 * abs(z)) AS t,
           2 * exp(-z * z / 2) / sqrt(2 * pi()) * t * (0.319381530 + t * (-0.356563782
               + t * (1.781477937 + t * (-1.821255978 + t * 1.330274429)))) AS p_value
    FROM measured
)
SELECT * EXCLUDE (t, p_value),
       (p_value < threshold AND (treatment != 'logit_code' OR correlation > 0)) IS TRUE
           AS recommended
FROM tested
