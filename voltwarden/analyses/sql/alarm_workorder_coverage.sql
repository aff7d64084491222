-- uses: fact_alarms, fact_workorders
SELECT fault_hex_code, count(DISTINCT alarm_record_id) AS alarm_cnt,
    count(DISTINCT alarm_record_id) FILTER (workorder_id IS NOT NULL) AS handled_cnt,
    count(DISTINCT alarm_record_id) FILTER (fault_level = 3) AS severe_cnt,
    count(*) FILTER (fault_level = 3 AND workorder_id IS NULL) AS severe_unhandled_cnt,
    count(workorder_id) AS workorder_cnt,
    100 * count(*) FILTER (handle_result = 'FALSE_ALARM') / nullif(workorder_cnt, 0) AS false_alarm_rate,
    avg(response_lag_sec) AS avg_response_lag_sec
FROM (SELECT DISTINCT alarm_record_id, fault_hex_code, fault_level FROM fact_alarms WHERE fault_hex_code IS NOT NULL)
LEFT JOIN fact_workorders USING (alarm_record_id) GROUP BY fault_hex_code
