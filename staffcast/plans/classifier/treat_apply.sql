-- uses: training_table, level_codes
WITH imputed AS (
    SELECT dept, post_pd, npi, provider_type,
           coalesce(COLUMNS('fte$|wrvus$|appts|slots'),
                    avg(COLUMNS('fte$|wrvus$|appts|slots')) FILTER (post_pd < 201901) OVER (), 0),
           (COLUMNS('.*(?:fte$|wrvus$|appts|slots).*') IS NULL)::INT AS '\0_is_bad'
    FROM training_table
    QUALIFY post_pd >= 201901
)
SELECT imputed.*, coalesce(prevalence_code, 0) AS prevalence_code,
       coalesce(logit_code, 0) AS logit_code, indicator
FROM imputed LEFT JOIN level_codes AS codes
    ON sample = 'early' AND imputed.provider_type IS NOT DISTINCT FROM codes.provider_type
