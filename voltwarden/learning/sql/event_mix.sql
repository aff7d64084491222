-- The driving styles without their learned segment.
-- uses: fact_behavior
SELECT user_id, count(*) AS event_cnt,
    count(*) FILTER (risk_type IN ('HARD_BRAKE', 'HARD_ACCEL', 'RAPID_ACCEL', 'SHARP_TURN')) / count(*) AS harsh_share,
    count(*) FILTER (risk_type = 'SPEEDING') / count(*) AS speeding_share,
    count(*) FILTER (risk_type = 'FATIGUE') / count(*) AS fatigue_share,
    count(*) FILTER (risk_type IN ('UNBUCKLED', 'NO_SEATBELT')) / count(*) AS unbuckled_share
FROM fact_behavior WHERE user_id IS NOT NULL GROUP BY user_id HAVING event_cnt >= 10
