WITH observed AS (
    SELECT provider_number, post_pd // 100 * 12 + post_pd % 100 - 1 AS month, feature,
           sum(amount) FILTER (isfinite(amount)) AS amount
    FROM provider_productivity
    UNPIVOT INCLUDE NULLS (amount FOR feature IN (provider_clinical_fte, wrvus))
    WHERE provider_number IS NOT NULL
      AND post_pd BETWEEN 201701 AND 201910 AND post_pd % 100 BETWEEN 1 AND 12
    GROUP BY ALL
), spine AS (
    SELECT *, unnest(range(2017 * 12, 2019 * 12 + 10)) AS month
    FROM (SELECT DISTINCT provider_number, feature FROM observed)
), neighbours AS (
    SELECT *,
           last_value(amount IGNORE NULLS) OVER back AS p,
           month - max(if(amount IS NULL, NULL, month)) OVER back AS a,
           last_value(amount IGNORE NULLS) OVER ahead AS n,
           min(if(amount IS NULL, NULL, month)) OVER ahead - month AS b,
           coalesce(amount, p + (n - p) * a / (a + b), p) AS value
    FROM spine LEFT JOIN observed USING (provider_number, feature, month)
    WINDOW back AS (PARTITION BY provider_number, feature ORDER BY month),
           ahead AS (PARTITION BY provider_number, feature ORDER BY month DESC)
), means AS (
    SELECT *,
           coalesce(avg(value) OVER w, 0) AS total,
           coalesce(value, 0) AS mav_1,
           coalesce(avg(value) OVER (w ROWS 1 PRECEDING), 0) AS mav_2,
           coalesce(avg(value) OVER (w ROWS 2 PRECEDING), 0) AS mav_3,
           coalesce(avg(value) OVER (w ROWS 4 PRECEDING), 0) AS mav_5,
           1e-9 * greatest(1, abs(total)) AS noise
    FROM neighbours
    WINDOW w AS (PARTITION BY provider_number, feature ORDER BY month)
)
SELECT provider_number, (month // 12 * 100 + month % 12 + 1)::INT AS post_pd, feature, value, total,
       mav_1, if(abs(mav_1 - total) <= noise, 0, mav_1 - total) AS mav_1_vs_total,
       sign(mav_1_vs_total)::INT AS mav_1_trend,
       mav_2, if(abs(mav_2 - total) <= noise, 0, mav_2 - total) AS mav_2_vs_total,
       sign(mav_2_vs_total)::INT AS mav_2_trend,
       mav_3, if(abs(mav_3 - total) <= noise, 0, mav_3 - total) AS mav_3_vs_total,
       sign(mav_3_vs_total)::INT AS mav_3_trend,
       mav_5, if(abs(mav_5 - total) <= noise, 0, mav_5 - total) AS mav_5_vs_total,
       sign(mav_5_vs_total)::INT AS mav_5_trend
FROM means
