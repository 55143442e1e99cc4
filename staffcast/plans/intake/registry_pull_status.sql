-- uses: registry_lookup, registry_documents
WITH ids AS (
    SELECT provider_npi AS npi, count(*) AS n_rows
    FROM provider_productivity WHERE provider_npi IS NOT NULL GROUP BY ALL
), calls AS (
    SELECT requested_npi AS npi, count(*) AS n,
           bool_or(try_cast(document ->> 'result_count' AS DOUBLE) = 0) AS no_result
    FROM registry_documents GROUP BY ALL
)
SELECT npi, n_rows, coalesce(n, 0) AS n_responses,
       CASE WHEN npi < 1000000000 THEN 'invalid'
            WHEN npi IN (SELECT npi FROM registry_lookup) THEN 'found'
            WHEN n IS NULL THEN 'not_requested'
            WHEN no_result THEN 'no_result'
            ELSE 'failed' END AS status
FROM ids LEFT JOIN calls USING (npi)
