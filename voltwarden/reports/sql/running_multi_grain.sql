-- uses: vehicle_running_daily
WITH periods AS (SELECT *, unnest(['WEEK', 'MONTH', 'QUARTER']) AS period_type FROM vehicle_running_daily),
members AS (
    SELECT *, unnest(['VEHICLE', 'MODEL', 'CITY', 'PROVINCE', 'FLEET']) AS grain,
        unnest([vin, model_name, city_code, province_code, 'ALL']) AS member
    FROM periods
)
SELECT period_type, date_trunc(period_type, stat_date)::DATE AS period_start, grain,
    coalesce(member, 'Unknown') AS member,
    count(DISTINCT vin) AS vehicle_cnt, count(*) AS vehicle_days, sum(total_mileage) AS total_mileage,
    sum(driving_duration_min)::BIGINT AS driving_duration_min, sum(energy_consumption_kwh) AS energy_kwh,
    100 * energy_kwh / nullif(round(sum(total_mileage), 1), 0) AS energy_per_100km, max(max_speed) AS max_speed
FROM members GROUP BY 1, 2, 3, 4
