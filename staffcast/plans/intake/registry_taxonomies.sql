-- uses: registry_documents
SELECT response_id, result_no::INT AS result_no, taxonomy_no::INT AS taxonomy_no,
       if(json_type(result, '$.number') IN ('BIGINT', 'UBIGINT'),
          try_cast(result ->> 'number' AS BIGINT), NULL) AS npi,
       taxonomy ->> 'desc' AS specialty_desc,
       try_cast(taxonomy ->> 'primary' AS BOOLEAN) AS "primary"
FROM registry_documents,
     unnest(json_extract(document, '$.results[*]')) WITH ORDINALITY AS r(result, result_no),
     unnest(json_extract(result, '$.taxonomies[*]')) WITH ORDINALITY AS t(taxonomy, taxonomy_no)
