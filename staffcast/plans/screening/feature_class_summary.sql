-- uses: labelled_values
SELECT feature, label, label_value, count(*) AS n, avg(value) AS mean,
       stddev_samp(value) AS stddev, min(value) AS min, quantile_cont(value, 0.25) AS p25,
       quantile_cont(value, 0.5) AS p50, quantile_cont(value, 0.75) AS p75, max(value) AS max
FROM labelled_values
GROUP BY ALL
