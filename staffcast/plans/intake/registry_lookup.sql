-- uses: usable_responses, valid_ids
SELECT * EXCLUDE (requested_npi, fetched_at, response_id)
FROM usable_responses
WHERE requested_npi IN (SELECT npi FROM valid_ids)
QUALIFY row_number() OVER (PARTITION BY npi ORDER BY fetched_at DESC, response_id DESC) = 1
