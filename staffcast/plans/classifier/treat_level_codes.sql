-- uses: level_codes
SELECT * EXCLUDE (sample, indicator) FROM level_codes WHERE sample = 'all'
