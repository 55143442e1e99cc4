WITH split AS (
    SELECT file_name, line_no,
           regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),){6}') AS well_formed,
           [nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')
            FOR field IN regexp_extract_all(line_text || ',', '("([^"]|"")*"|[^",]*),', 1)] AS f
    FROM registry_cache_lines
    WHERE line_no != 1
), typed AS (
    SELECT *,
           try_cast(regexp_extract(f[1], '^\d{1,18}$') AS BIGINT) AS npi,
           try_cast(regexp_extract(f[2], '^\d{4}-\d\d-\d\d$') AS DATE) AS enumeration_date,
           try_cast(regexp_extract(f[3], '^\d{4}-\d\d-\d\d$') AS DATE) AS last_updated,
           f[4] AS sole_proprietor, f[5] AS specialty_desc,
           CASE lower(f[6]) WHEN 'true' THEN true WHEN 'false' THEN false END AS "primary"
    FROM split
)
SELECT file_name, line_no,
       well_formed AND npi IS NOT NULL
           AND (f[2] IS NULL) = (enumeration_date IS NULL)
           AND (f[3] IS NULL) = (last_updated IS NULL)
           AND (f[6] IS NULL) = ("primary" IS NULL) AS accepted,
       if(accepted, COLUMNS(* EXCLUDE (file_name, line_no, well_formed, f)), NULL)
FROM typed
