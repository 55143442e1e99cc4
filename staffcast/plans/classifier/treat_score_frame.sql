-- uses: variable_scores
SELECT * EXCLUDE (sample) FROM variable_scores WHERE sample = 'all'
