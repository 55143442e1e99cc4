-- uses: labelled_values, class_ranges
WITH binned AS (
    SELECT feature, label_value, value,
           least(10, 1 + floor(10 * (value - range_min) / (range_max - range_min) + 1e-9)) AS bin_no
    FROM labelled_values JOIN class_ranges USING (feature, label, label_value)
)
SELECT feature, label_value, bin_no::INT AS bin_no, range_min, range_max, count(value) AS n
FROM (SELECT *, unnest(range(1, 11)) AS bin_no FROM class_ranges)
LEFT JOIN binned USING (feature, label_value, bin_no)
GROUP BY ALL
