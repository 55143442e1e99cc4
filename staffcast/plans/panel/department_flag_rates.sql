-- uses: enrich_providers
SELECT dept, post_pd,
       sum(is_sole_prop)::DOUBLE AS is_sole_prop_sum, avg(is_sole_prop) AS is_sole_prop_mean,
       sum(is_primary)::DOUBLE AS is_primary_sum, avg(is_primary) AS is_primary_mean,
       sum(is_male)::DOUBLE AS is_male_sum, avg(is_male) AS is_male_mean
FROM enrich_providers
WHERE dept IS NOT NULL AND post_pd BETWEEN 201701 AND 201910 AND post_pd % 100 BETWEEN 1 AND 12
GROUP BY ALL
