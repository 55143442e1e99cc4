-- The codes of each provider type in each sample, and its indicator if it is frequent.
-- uses: treatment_rows
WITH counts AS (
    SELECT sample, provider_type, count(*) AS n, sum(target)::BIGINT AS positives
    FROM treatment_rows GROUP BY ALL
), rates AS (
    SELECT *, sum(n) OVER w AS total, sum(positives) OVER w / total AS p,
           (positives + p) / (n + 1) AS q
    FROM counts WINDOW w AS (PARTITION BY sample)
)
SELECT sample, provider_type, n, positives, n / total AS prevalence_code,
       if(p IN (0, 1), 0, ln(q / (1 - q)) - ln(p / (1 - p))) AS logit_code,
       if(10 * n >= total, 'provider_type_lev_' || coalesce(provider_type, '_NA_'), NULL)
           AS indicator
FROM rates
