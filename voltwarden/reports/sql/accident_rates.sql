-- uses: fact_accidents, vehicle_running_daily, dim_vehicle_daily
WITH items AS (
    SELECT accident_date AS stat_date, * FROM fact_accidents WHERE accident_date IS NOT NULL
    UNION ALL BY NAME
    SELECT stat_date, model_name, total_mileage FROM vehicle_running_daily
),
months AS (
    SELECT date_trunc('month', stat_date)::DATE AS month_start, coalesce(model_name, 'Unknown') AS model_name,
        count(report_id) AS accident_cnt, count(*) FILTER (accident_level = 'MINOR') AS minor_cnt,
        count(*) FILTER (accident_level = 'MAJOR') AS major_cnt, count(*) FILTER (is_fire = 1) AS fire_cnt,
        coalesce(sum(casualties), 0)::BIGINT AS casualty_cnt, coalesce(round(sum(total_mileage), 1), 0) AS mileage
    FROM items GROUP BY 1, 2
),
sized AS (
    SELECT *, (SELECT count(*) FROM dim_vehicle_daily v WHERE coalesce(v.model_name, 'Unknown') = m.model_name
        AND last_day(month_start) BETWEEN start_date AND end_date) AS vehicle_cnt
    FROM months m
)
SELECT * EXCLUDE (mileage), mileage AS total_mileage,
    1e4 * accident_cnt / nullif(vehicle_cnt, 0) AS accidents_per_10k_vehicles,
    if(mileage > 0, 1e6 * accident_cnt / mileage, NULL) AS accidents_per_million_km
FROM sized
