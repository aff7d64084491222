-- uses: fact_alarms, fact_workorders, dim_vehicle_daily
WITH items AS (
    SELECT alarm_date AS stat_date, vin AS alarmed_vin, fault_level, is_safety_related FROM fact_alarms
    UNION ALL BY NAME
    SELECT create_date AS stat_date, workorder_id, response_lag_sec, is_resolved, feedback_score
    FROM fact_workorders WHERE create_date IS NOT NULL
),
sized AS (SELECT *, (SELECT count(*) FROM dim_vehicle_daily
    WHERE stat_date BETWEEN start_date AND end_date) AS fleet_size FROM items)
SELECT stat_date, count(alarmed_vin) AS alarm_total_cnt, count(DISTINCT alarmed_vin) AS alarm_vehicle_cnt, fleet_size,
    100 * alarm_vehicle_cnt / nullif(fleet_size, 0) AS alarm_vehicle_rate,
    count(*) FILTER (fault_level = 3) AS alarm_level_3_cnt,
    count(*) FILTER (is_safety_related = 1) AS alarm_safety_related_cnt, count(workorder_id) AS alarm_workorder_cnt,
    avg(response_lag_sec) AS alarm_avg_response_time_sec,
    100 * count(*) FILTER (response_lag_sec <= 300) / nullif(alarm_workorder_cnt, 0) AS alarm_response_sla_rate,
    100 * count(*) FILTER (is_resolved = 1) / nullif(alarm_workorder_cnt, 0) AS alarm_resolve_rate,
    avg(feedback_score) AS alarm_avg_user_score
FROM sized GROUP BY stat_date, fleet_size
