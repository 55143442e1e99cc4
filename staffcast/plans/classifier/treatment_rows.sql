-- The training rows that a treatment learns from: 'all' of them, or the 'early' ones before 2019.
-- uses: training_table
SELECT 'all' AS sample, post_pd % 5 AS fold, * FROM training_table
UNION ALL
SELECT 'early', post_pd % 5, * FROM training_table WHERE post_pd < 201901
