-- uses: penalised_events, vehicle_running_daily
SELECT e.vin, e.vehicle_sk, event_date AS stat_date, count(*) AS total_risk_event_cnt,
    count(*) FILTER (risk_type = 'HARD_BRAKE') AS hard_brake_cnt,
    count(*) FILTER (risk_type IN ('HARD_ACCEL', 'RAPID_ACCEL')) AS hard_accel_cnt,
    count(*) FILTER (risk_type = 'SHARP_TURN') AS sharp_turn_cnt,
    count(*) FILTER (risk_type = 'SPEEDING') AS speeding_cnt,
    count(*) FILTER (risk_type = 'FATIGUE') AS fatigue_driving_cnt,
    count(*) FILTER (risk_type IN ('UNBUCKLED', 'NO_SEATBELT')) AS unbuckled_cnt,
    count(*) FILTER (risk_level = 'HIGH') AS high_risk_cnt, count(*) FILTER (risk_level = 'MEDIUM') AS medium_risk_cnt,
    count(*) FILTER (risk_level = 'LOW') AS low_risk_cnt, max(e.g_value) AS max_g_value,
    max(e.acceleration_g) AS max_acceleration, max(e.max_speed) AS max_speed_value, 100 - sum(points) AS driving_score,
    100 * count(*) / nullif(max(total_mileage), 0) AS risk_event_per_100km
FROM penalised_events e LEFT JOIN vehicle_running_daily r ON r.vin = e.vin AND r.stat_date = event_date
GROUP BY 1, 2, 3
