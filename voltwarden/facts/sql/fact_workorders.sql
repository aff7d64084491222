-- uses: latest_cases, dim_vehicle_daily
WITH orders AS (
    SELECT dt, update_time, unnest(json_transform(doc, '{
        "workorder_id": "VARCHAR", "vin": "VARCHAR", "alarm_record_id": "VARCHAR", "user_id": "VARCHAR",
        "alarm_trigger_time": "BIGINT", "create_time": "BIGINT", "assign_time": "BIGINT", "contact_user_time": "BIGINT",
        "rescue_arrive_time": "BIGINT", "close_time": "BIGINT", "status": "VARCHAR", "priority": "VARCHAR",
        "handle_result": "VARCHAR", "feedback_score": "INT", "is_resolved": "INT", "operator_id": "VARCHAR",
        "rescue_team_id": "VARCHAR", "lat": "DOUBLE", "lon": "DOUBLE"}'))
    FROM latest_cases WHERE source_table = 'alarm_handling'
)
SELECT workorder_id, o.vin, coalesce(vehicle_sk, '-1') AS vehicle_sk, alarm_record_id, user_id,
    to_timestamp(alarm_trigger_time) AS alarm_trigger_time, to_timestamp(create_time) AS create_time_wo,
    to_timestamp(assign_time) AS assign_time, to_timestamp(contact_user_time) AS contact_user_time,
    to_timestamp(rescue_arrive_time) AS rescue_arrive_time, to_timestamp(close_time) AS close_time,
    create_time_wo::DATE AS create_date, create_time - o.alarm_trigger_time AS response_lag_sec,
    (o.close_time - create_time) / 3600 AS handle_duration_hour, status AS workorder_status, priority, handle_result,
    feedback_score, is_resolved, operator_id, rescue_team_id, lat, lon, dt AS etl_date, update_time
FROM orders o LEFT JOIN dim_vehicle_daily v ON v.vin = o.vin AND to_timestamp(create_time)::DATE BETWEEN start_date
    AND end_date
