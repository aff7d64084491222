-- uses: fact_alarms, fact_workorders
SELECT vin, vehicle_sk, model_name, alarm_date AS stat_date, count(*) AS total_alarm_cnt,
    count(*) FILTER (fault_level = 1) AS level_1_alarm_cnt, count(*) FILTER (fault_level = 2) AS level_2_alarm_cnt,
    count(*) FILTER (fault_level = 3) AS level_3_alarm_cnt,
    count(*) FILTER (is_safety_related = 1) AS safety_related_alarm_cnt,
    count(*) FILTER (fault_category = 'BATTERY') AS battery_fault_cnt,
    count(*) FILTER (fault_category = 'MOTOR') AS motor_fault_cnt,
    count(*) FILTER (fault_category = 'VEHICLE') AS vehicle_fault_cnt,
    count(*) FILTER (coalesce(fault_category, 'OTHER') = 'OTHER') AS other_fault_cnt,
    count(DISTINCT fault_hex_code) AS unique_fault_code_cnt, count(DISTINCT alarm_time) // 2 AS alarm_duration_min,
    min(alarm_time) AS first_alarm_time, max(alarm_time) AS last_alarm_time,
    (SELECT count(*) FROM fact_workorders w WHERE w.vin = a.vin AND create_date = alarm_date) AS workorder_created_cnt
FROM fact_alarms a GROUP BY vin, vehicle_sk, model_name, alarm_date
