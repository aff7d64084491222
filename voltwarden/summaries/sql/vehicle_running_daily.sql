-- uses: fact_running, telemetry_samples
WITH steps AS (
    SELECT r.*, list_max(probe_temp_list)::DOUBLE - 40 AS hottest,
        if(r.speed > 0, coalesce(s.odometer - lag(s.odometer) OVER by_day, 0), 0) AS step,
        (lag(r.vehicle_status) OVER by_day = 1
            AND epoch_us(collect_time) - epoch_us(lag(collect_time) OVER by_day) <= 1800e6) IS TRUE AS carries_on
    FROM fact_running r JOIN telemetry_samples s USING (vin, collect_time)
    WINDOW by_day AS (PARTITION BY vin, r.collect_date ORDER BY collect_time)
)
SELECT vin, vehicle_sk, model_name, battery_type, province_code, city_code, collect_date AS stat_date,
    sum(step) / 10 AS total_mileage, count(*) FILTER (vehicle_status = 1) // 2 AS driving_duration_min,
    count(*) // 2 AS online_duration_min, count(*) FILTER (vehicle_status = 1 AND NOT carries_on) AS trip_count,
    avg(speed) FILTER (speed > 0) AS avg_speed, max(speed) AS max_speed,
    sum(abs(total_current) * total_voltage) / 120000 AS energy_consumption_kwh,
    100 * energy_consumption_kwh / nullif(total_mileage, 0) AS avg_energy_per_100km,
    avg(soc) AS avg_soc, max(soc) - min(soc) AS soc_consumption,
    sum(if(run_mode = 1, step, 0)) / 10 AS pure_electric_mileage, sum(if(run_mode = 2, step, 0)) / 10 AS hybrid_mileage,
    sum(if(run_mode = 3, step, 0)) / 10 AS fuel_mileage, avg(total_voltage) AS avg_voltage,
    avg(total_current) AS avg_current,
    max(hottest) AS max_battery_temp, avg(hottest) AS avg_battery_temp, max(main_motor_temp) AS max_motor_temp,
    count(*) AS valid_record_cnt, count(*) FILTER (is_valid_gps = 0) AS invalid_gps_cnt,
    100 * avg(is_valid_gps) AS data_quality_score
FROM steps GROUP BY 1, 2, 3, 4, 5, 6, 7
