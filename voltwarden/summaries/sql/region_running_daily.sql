-- uses: vehicle_running_daily, penalised_events, fact_accidents
WITH events AS (
    SELECT coalesce(city_code, '-1') AS city_code, event_date AS stat_date, vin, count(*) AS event_cnt,
        sum(points) AS points
    FROM penalised_events GROUP BY 1, 2, 3
),
driving AS (
    SELECT city_code, stat_date, count(*) FILTER (trip_count > 0) AS active, count(trip_count) AS online,
        sum(total_mileage) AS mileage, sum(driving_duration_min) / 60 AS driven_hours, sum(event_cnt) AS event_cnt,
        count(event_cnt) AS risky, avg(100 - coalesce(points, 0)) AS score
    FROM (SELECT * REPLACE (coalesce(city_code, '-1') AS city_code) FROM vehicle_running_daily)
    FULL JOIN events USING (city_code, stat_date, vin) GROUP BY 1, 2
),
crashes AS (
    SELECT coalesce(city_code, '-1') AS city_code, accident_date AS stat_date, count(*) AS crash_cnt,
        count(DISTINCT vin) AS crashed
    FROM fact_accidents WHERE accident_date IS NOT NULL GROUP BY 1, 2
)
SELECT city_code[:2] AS province_code, city_code, province.region_name AS province_name, city.region_name AS city_name,
    stat_date, coalesce(active, 0) AS active_vehicle_cnt, coalesce(online, 0) AS online_vehicle_cnt,
    coalesce(mileage, 0) AS total_mileage, mileage / nullif(active, 0) AS avg_mileage_per_vehicle,
    coalesce(driven_hours, 0) AS total_driving_duration_hour, coalesce(event_cnt, 0)::BIGINT AS total_risk_event_cnt,
    coalesce(risky, 0) AS risk_vehicle_cnt, score AS avg_driving_score, coalesce(crash_cnt, 0) AS accident_cnt,
    coalesce(crashed, 0) AS accident_vehicle_cnt
FROM driving FULL JOIN crashes USING (city_code, stat_date)
LEFT JOIN admin_regions province ON province.region_id = city_code[:2] || '0000'
LEFT JOIN admin_regions city ON city.region_id = city_code || '00'
