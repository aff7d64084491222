SELECT date_trunc('hour', collect_time) AS hour_start, count(*) AS message_cnt, count(DISTINCT vin) AS vehicle_cnt,
    count(DISTINCT vin) FILTER (vehicle_status = 1) AS active_vehicle_cnt,
    coalesce(sum(len(fault_codes)), 0)::BIGINT AS alarm_cnt,
    coalesce(sum(len(fault_codes)) FILTER (alarm_level = 3), 0)::BIGINT AS level_3_alarm_cnt,
    count(*) FILTER (max_temp_value - 40 > 60 OR max_temp_value - min_temp_value > 15) AS thermal_risk_cnt,
    max(max_temp_value)::DOUBLE - 40 AS max_temp
FROM (SELECT DISTINCT ON (msg_id) * FROM telemetry) WHERE vin IS NOT NULL AND collect_time IS NOT NULL GROUP BY 1
