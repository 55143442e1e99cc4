-- uses: treatment_rows, level_codes
SELECT dept, post_pd, npi, r.provider_type, indicator AS variable,
       (r.provider_type IS NOT DISTINCT FROM level_codes.provider_type)::INT AS value
FROM treatment_rows AS r JOIN level_codes USING (sample)
WHERE sample = 'all' AND indicator IS NOT NULL
