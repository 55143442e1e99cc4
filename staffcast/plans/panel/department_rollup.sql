-- uses: measure_values
WITH summary AS (
    PIVOT (SELECT * FROM measure_values
           WHERE dept IS NOT NULL
             AND post_pd BETWEEN 201701 AND 201910 AND post_pd % 100 BETWEEN 1 AND 12)
    ON measure IN (
        provider_clinical_fte, wrvus, uhcwrvus, new_patient_appts_14_days,
        new_patient_appts_scheduled, new_patient_appts_total_lag, completed_appts,
        possible_scheduled_appts, slots_available, percentage_completed_appts_available,
        percentage_completed_slots_available)
    USING avg(value) AS mean, sum(coalesce(value, 0)) AS sum, min(value) AS min, max(value) AS max,
          median(value) AS median, stddev_samp(value) AS std
    GROUP BY dept, post_pd
), sizes AS (
    SELECT dept_name AS dept, post_pd, count(*)::DOUBLE AS post_pd_count
    FROM provider_productivity GROUP BY ALL
)
SELECT * FROM sizes JOIN summary USING (dept, post_pd)
