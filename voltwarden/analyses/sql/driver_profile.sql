-- uses: fact_behavior, fact_accidents, dim_user_daily
WITH incidents AS (
    SELECT 'event' AS kind, user_id, event_date AS happened, risk_level FROM fact_behavior
    UNION ALL SELECT 'accident', owner_id, accident_date, NULL FROM fact_accidents
),
items AS (
    SELECT kind, i.user_id, risk_level, age_group, license_level
    FROM incidents i LEFT JOIN dim_user_daily u ON u.user_id = i.user_id AND happened BETWEEN start_date AND end_date
    UNION ALL SELECT 'user', user_id, NULL, age_group, license_level FROM dim_user_daily
    WHERE end_date = DATE '9999-12-31'
)
SELECT coalesce(age_group, 'Unknown') AS age_group, coalesce(license_level, 'Unknown') AS license_level,
    count(*) FILTER (kind = 'user') AS user_cnt, count(*) FILTER (kind = 'event') AS risk_event_cnt,
    count(*) FILTER (risk_level = 'HIGH') AS high_risk_cnt,
    count(DISTINCT user_id) FILTER (kind = 'event') AS risk_user_cnt,
    count(*) FILTER (kind = 'accident') AS accident_cnt, risk_event_cnt / nullif(user_cnt, 0) AS events_per_user,
    1000 * accident_cnt / nullif(user_cnt, 0) AS accidents_per_1000_users
FROM items GROUP BY 1, 2
