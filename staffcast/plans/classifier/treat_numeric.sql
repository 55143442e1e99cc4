-- uses: training_table
SELECT dept, post_pd, npi,
       coalesce(COLUMNS('fte$|wrvus$|appts|slots'),
                avg(COLUMNS('fte$|wrvus$|appts|slots')) OVER (), 0),
       (COLUMNS('.*(?:fte$|wrvus$|appts|slots).*') IS NULL)::INT AS '\0_is_bad'
FROM training_table
