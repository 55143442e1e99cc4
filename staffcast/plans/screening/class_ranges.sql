-- The histogram range of every feature in each class of target_30.
-- uses: labelled_values
SELECT feature, label, label_value,
       min(value) - if(min(value) = max(value), 0.5, 0) AS range_min,
       max(value) + if(min(value) = max(value), 0.5, 0) AS range_max
FROM labelled_values
WHERE label = 'target_30'
GROUP BY ALL
