-- uses: treat_apply, variable_scores
WITH chosen AS (
    SELECT variable, (row_number() OVER (ORDER BY variable) - 1)::INT AS column_no
    FROM variable_scores WHERE sample = 'early' AND recommended
), entries AS (
    SELECT dept, post_pd, npi,
           if(name LIKE '%code', 'provider_type_', '') || name AS variable, value
    FROM (SELECT dept, post_pd, npi, COLUMNS('fte|wrvus|appts|slots|code')::DOUBLE FROM treat_apply)
    UNPIVOT (value FOR name IN (COLUMNS(* EXCLUDE (dept, post_pd, npi))))
    UNION ALL
    SELECT dept, post_pd, npi, indicator, 1 FROM treat_apply
)
SELECT dept, post_pd, npi, column_no, variable, value
FROM entries JOIN chosen USING (variable)
WHERE value != 0
