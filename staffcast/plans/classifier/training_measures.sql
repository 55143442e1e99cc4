-- One row per training row and measure that it has.
-- uses: training_table
SELECT target, measure, value
FROM training_table
UNPIVOT (value FOR measure IN (COLUMNS('fte$|wrvus$|appts|slots')))
