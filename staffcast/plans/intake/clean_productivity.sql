WITH numbers AS (
    SELECT dept_name AS dept, post_pd, provider_npi AS npi, provider_name, gender,
           provider_type, provider_specialty, provider_reporting_specialty,
           if(isfinite(COLUMNS('fte$|wrvus$')), COLUMNS('fte$|wrvus$'), NULL),
           try_cast(regexp_extract(
               COLUMNS('appts|slots'),
               '^[\s\v]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[\s\v]*$', 1) AS DOUBLE),
           loaded_at
    FROM provider_productivity
), filled AS (
    SELECT COLUMNS(lambda c: NOT regexp_matches(c, 'appts|slots')),
           if(isfinite(COLUMNS('appts|slots')), COLUMNS('appts|slots'), 0)
    FROM numbers
), divided AS (
    SELECT *, completed_appts / possible_scheduled_appts AS of_booked,
           completed_appts / slots_available AS of_slots
    FROM filled
)
SELECT * EXCLUDE (of_booked, of_slots, loaded_at),
       if(isfinite(of_booked), of_booked, NULL) AS percentage_completed_appts_available,
       if(isfinite(of_slots), of_slots, NULL) AS percentage_completed_slots_available,
       loaded_at
FROM divided
