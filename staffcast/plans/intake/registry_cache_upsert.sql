-- uses: registry_cache_import, registry_lookup
WITH starting AS (
    SELECT * EXCLUDE (file_name, line_no, accepted)
    FROM registry_cache_import
    WHERE accepted
    QUALIFY row_number() OVER (PARTITION BY npi ORDER BY file_name DESC, line_no DESC) = 1
)
SELECT *, if(npi IN (SELECT npi FROM starting), 'replaced', 'added') AS origin FROM registry_lookup
UNION ALL
SELECT *, 'kept' FROM starting ANTI JOIN registry_lookup USING (npi)
