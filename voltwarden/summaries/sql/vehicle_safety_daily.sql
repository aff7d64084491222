-- uses: vehicle_running_daily, vehicle_behavior_daily, battery_health_daily, vehicle_alarm_daily, fact_accidents
WITH crashes AS (
    SELECT vin, accident_date AS stat_date, count(*) AS crash_cnt,
        min(accident_level) FILTER (accident_level IN ('MAJOR', 'MINOR')) AS worst_accident_level
    FROM fact_accidents WHERE vin IS NOT NULL AND accident_date IS NOT NULL GROUP BY 1, 2
)
SELECT vin, stat_date, total_mileage, driving_duration_min, coalesce(hard_brake_cnt, 0) AS hard_brake_cnt,
    coalesce(speeding_cnt, 0) AS speeding_cnt, coalesce(driving_score, 100) AS driving_score,
    max_temp_value AS max_battery_temp, is_thermal_risk, coalesce(battery_fault_cnt, 0) AS battery_alarm_cnt,
    coalesce(crash_cnt, 0) AS accident_cnt, worst_accident_level
FROM vehicle_running_daily FULL JOIN vehicle_behavior_daily USING (vin, stat_date)
FULL JOIN battery_health_daily USING (vin, stat_date) FULL JOIN vehicle_alarm_daily USING (vin, stat_date)
FULL JOIN crashes USING (vin, stat_date)
