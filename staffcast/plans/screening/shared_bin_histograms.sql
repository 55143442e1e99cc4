-- uses: labelled_values, class_ranges
WITH ranges AS (
    SELECT * EXCLUDE (label_value) FROM class_ranges WHERE label_value = 0
), binned AS (
    SELECT feature, label_value,
           CASE WHEN value < range_min THEN 0 WHEN value > range_max THEN 11
                ELSE least(10, 1 + floor(10 * (value - range_min) / (range_max - range_min) + 1e-9))
           END AS bin_no
    FROM labelled_values JOIN ranges USING (feature, label)
)
SELECT feature, bin_no::INT AS bin_no, range_min, range_max,
       count(*) FILTER (label_value = 0) AS negatives,
       count(*) FILTER (label_value = 1) AS positives
FROM (SELECT *, unnest(range(12)) AS bin_no FROM ranges)
LEFT JOIN binned USING (feature, bin_no)
GROUP BY ALL
