-- uses: training_table
SELECT dept, post_pd, target, matched, coalesce(npi, 0) AS npi,
       coalesce(COLUMNS('provider_name|gender'), 'UNKNOWN'),
       coalesce(COLUMNS('type$|specialty$'), 'Not Provided'),
       coalesce(COLUMNS('fte$|wrvus$|^new_patient|appts$|^slots'), 0),
       COLUMNS('^percentage')
FROM training_table
