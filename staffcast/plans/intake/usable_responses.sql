-- uses: registry_documents
WITH first_results AS (
    SELECT *, document -> '$.results[0]' AS result
    FROM registry_documents
    WHERE try_cast(document ->> 'result_count' AS DOUBLE) IS DISTINCT FROM 0
), fields AS (
    SELECT requested_npi, fetched_at, response_id,
           try_cast(result ->> 'number' AS BIGINT) AS npi,
           result ->> '$.basic.enumeration_date' AS enumeration_date,
           result ->> '$.basic.last_updated' AS last_updated,
           result ->> '$.basic.sole_proprietor' AS sole_proprietor,
           result ->> '$.taxonomies[0].desc' AS specialty_desc,
           try_cast(result ->> '$.taxonomies[0].primary' AS BOOLEAN) AS "primary"
    FROM first_results
    WHERE json_type(result, '$.number') IN ('BIGINT', 'UBIGINT')
)
SELECT * REPLACE (
    try_cast(regexp_extract(enumeration_date, '^\d{4}-\d\d-\d\d$') AS DATE) AS enumeration_date,
    try_cast(regexp_extract(last_updated, '^\d{4}-\d\d-\d\d$') AS DATE) AS last_updated)
FROM fields
