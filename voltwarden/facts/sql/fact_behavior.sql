-- uses: dim_vehicle_daily
WITH events AS (
    SELECT *, event_time::DATE AS event_date, abs(end_speed - start_speed) / nullif(duration, 0) AS speed_change
    FROM risk_events WHERE vin IS NOT NULL AND event_time IS NOT NULL
    QUALIFY log_id = max(log_id) OVER (PARTITION BY vin, event_time, risk_type)
)
SELECT log_id, md5(e.vin || strftime(event_time, '%Y-%m-%d %H:%M:%S.%f') || risk_type) AS event_id, e.vin,
    coalesce(vehicle_sk, '-1') AS vehicle_sk, user_id, model_name, region_name[:2] AS province_code,
    region_name[:4] AS city_code, event_time, event_date, hour(event_time)::INT AS event_hour, risk_type,
    coalesce(MAP {
        'HARD_BRAKE': '急刹车', 'HARD_ACCEL': '急加速', 'RAPID_ACCEL': '急加速', 'SHARP_TURN': '急转弯',
        'SPEEDING': '超速', 'FATIGUE': '疲劳驾驶', 'UNBUCKLED': '未系安全带', 'NO_SEATBELT': '未系安全带'
    }[risk_type], risk_type) AS event_type,
    if(g_value >= 0.6, 'HIGH', if(g_value >= 0.4, 'MEDIUM', 'LOW')) AS risk_level, duration AS duration_sec,
    start_speed, end_speed, max_speed, speed_change * 3.6 AS acceleration_g, speed_change / 3.6 AS acceleration_ms2,
    turn_angle, g_value, lat / 1e6 AS lat, lon / 1e6 AS lon, province, city, weather, road_type, dt AS etl_date
FROM events e LEFT JOIN dim_vehicle_daily v ON v.vin = e.vin AND event_date BETWEEN start_date AND end_date
