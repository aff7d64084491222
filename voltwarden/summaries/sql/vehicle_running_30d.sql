-- uses: vehicle_running_daily, vehicle_behavior_daily, battery_health_daily
WITH days AS (
    SELECT r.*, coalesce(total_risk_event_cnt, 0) AS events, coalesce(driving_score, 100) AS score, avg_soh
    FROM vehicle_running_daily r
    LEFT JOIN vehicle_behavior_daily USING (vin, stat_date) LEFT JOIN battery_health_daily USING (vin, stat_date)
)
SELECT vin, arg_max_null(vehicle_sk, d.stat_date) AS vehicle_sk, arg_max_null(model_name, d.stat_date) AS model_name,
    dt AS stat_date, round(sum(total_mileage), 1) AS total_mileage_30d,
    sum(driving_duration_min)::BIGINT AS total_driving_duration_min, count(*) AS active_days,
    avg(total_mileage) AS avg_daily_mileage, sum(energy_consumption_kwh) AS total_energy_consumption,
    100 * total_energy_consumption / nullif(total_mileage_30d, 0) AS avg_energy_per_100km,
    sum(events)::BIGINT AS total_risk_event_cnt_30d, avg(score) AS avg_driving_score_30d,
    arg_min(avg_soh, d.stat_date) AS soh_start, arg_max(avg_soh, d.stat_date) AS soh_end,
    soh_end - soh_start AS soh_degradation
FROM days d JOIN (SELECT DISTINCT dt FROM telemetry) ON d.stat_date BETWEEN dt - 30 AND dt
GROUP BY vin, dt
