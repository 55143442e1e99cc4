-- uses: clean_productivity
SELECT * REPLACE (
    nullif(dept, '') AS dept, nullif(provider_name, '') AS provider_name,
    nullif(gender, '') AS gender, nullif(provider_type, '') AS provider_type,
    nullif(provider_specialty, '') AS provider_specialty,
    nullif(provider_reporting_specialty, '') AS provider_reporting_specialty)
FROM clean_productivity
