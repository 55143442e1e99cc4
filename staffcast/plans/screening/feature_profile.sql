-- uses: feature_values
SELECT feature, count(value) AS n, count(DISTINCT value) AS cardinality,
       avg(value) AS mean, stddev_samp(value) AS stddev, min(value) AS min,
       quantile_cont(value, 0.05) AS p5, quantile_cont(value, 0.25) AS p25,
       quantile_cont(value, 0.5) AS p50, quantile_cont(value, 0.75) AS p75,
       quantile_cont(value, 0.95) AS p95, max(value) AS max,
       if(n >= 4 AND cardinality = 1, 0, kurtosis(value)) AS kurtosis,
       if(n >= 3 AND cardinality = 1, 0, skewness(value)) AS skew
FROM feature_values
GROUP BY feature
