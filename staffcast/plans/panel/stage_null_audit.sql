-- uses: clean_productivity, build_panel, horizon_labels, filled_panel, training_table
WITH cells AS (
    SELECT 'clean' AS stage, name, value
    FROM (UNPIVOT (SELECT COLUMNS(*) IS NULL FROM clean_productivity) ON COLUMNS(*))
    UNION ALL
    SELECT 'panel', * FROM (UNPIVOT (SELECT COLUMNS(*) IS NULL FROM build_panel) ON COLUMNS(*))
    UNION ALL
    SELECT 'interpolated', *
    FROM (UNPIVOT (SELECT COLUMNS(*) IS NULL FROM horizon_labels) ON COLUMNS(*))
    UNION ALL
    SELECT 'interpolated', feature, value IS NULL FROM filled_panel
    UNION ALL
    SELECT 'training', *
    FROM (UNPIVOT (SELECT COLUMNS(*) IS NULL FROM training_table) ON COLUMNS(*))
)
SELECT stage, name AS column_name, count(*) AS n_rows,
       (count(*) OVER (PARTITION BY stage))::INT AS n_columns, count(*) FILTER (value) AS n_null
FROM cells
GROUP BY stage, name
