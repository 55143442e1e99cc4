-- One row per cleaned productivity row and measure.
-- uses: clean_productivity
SELECT dept, post_pd, measure, value
FROM clean_productivity
UNPIVOT INCLUDE NULLS (value FOR measure IN (COLUMNS('fte$|wrvus$|appts|slots')))
