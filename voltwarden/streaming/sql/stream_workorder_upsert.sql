-- uses: fact_workorders, latest_cases
SELECT workorder_id, vin, workorder_status, priority, handle_result, create_time_wo, close_time, response_lag_sec, ts,
    log_id
FROM fact_workorders JOIN latest_cases ON source_table = 'alarm_handling' AND record_id = workorder_id
