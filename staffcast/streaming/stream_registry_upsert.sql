-- uses: usable_responses
SELECT * EXCLUDE (requested_npi, fetched_at, response_id), response_id
FROM usable_responses
WHERE requested_npi >= 1000000000
QUALIFY row_number() OVER (PARTITION BY npi ORDER BY fetched_at DESC, response_id DESC) = 1
