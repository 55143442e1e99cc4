WITH parsed AS (
    SELECT post_pd, counter, text, try_cast(regexp_extract(
        text, '^[\s\v]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[\s\v]*$', 1) AS DOUBLE) AS number
    FROM provider_productivity
    UNPIVOT INCLUDE NULLS (text FOR counter IN (COLUMNS('appts|slots')))
)
SELECT post_pd, counter,
       count(*) FILTER (text IS NULL) AS n_null,
       count(text) FILTER (isfinite(number) IS NOT TRUE) AS n_unparsed,
       count(*) FILTER (number = 0) AS n_zero,
       count(*) FILTER (isfinite(number) AND number != 0) AS n_nonzero
FROM parsed
GROUP BY ALL
