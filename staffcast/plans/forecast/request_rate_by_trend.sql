-- uses: engineer_features, lead_outcomes
WITH trends AS (
    SELECT feature AS base_feature, name[5]::INT AS window_months, trend, horizon, outcome
    FROM (engineer_features JOIN lead_outcomes USING (dept, post_pd))
    UNPIVOT (trend FOR name IN (mav_1_trend, mav_2_trend, mav_3_trend, mav_5_trend))
)
SELECT base_feature, window_months, trend, horizon, count(*) AS n,
       sum(outcome)::BIGINT AS positives, positives / n AS request_rate,
       request_rate / nullif(any_value(overall), 0) AS lift
FROM trends JOIN (SELECT horizon, avg(outcome) AS overall FROM trends GROUP BY ALL) USING (horizon)
GROUP BY base_feature, window_months, trend, horizon
