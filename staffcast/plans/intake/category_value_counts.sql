SELECT column_name, value, count(*) AS n,
       row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value) AS rank_no
FROM provider_productivity
UNPIVOT (value FOR column_name IN (
    dept_name, gender, provider_type, provider_specialty, provider_reporting_specialty))
GROUP BY column_name, value
