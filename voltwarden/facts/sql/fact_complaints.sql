-- uses: latest_cases, dim_vehicle_daily
WITH complaints AS (
    SELECT dt, update_time, unnest(json_transform(doc, '{
        "complaint_id": "VARCHAR", "user_id": "VARCHAR", "vin": "VARCHAR", "complaint_type": "VARCHAR",
        "complaint_channel": "VARCHAR", "severity_level": "VARCHAR", "submit_time": "BIGINT", "accept_time": "BIGINT",
        "verify_time": "BIGINT", "resolve_time": "BIGINT", "close_time": "BIGINT", "callback_time": "BIGINT",
        "status": "VARCHAR", "is_quality_issue": "INT", "resolution_type": "VARCHAR", "compensation_amount": "DOUBLE",
        "user_satisfaction": "INT", "is_escalated": "INT", "handler_id": "VARCHAR", "department": "VARCHAR",
        "province": "VARCHAR", "city": "VARCHAR"}'))
    FROM latest_cases WHERE source_table = 'safety_complaint'
)
SELECT complaint_id, user_id, c.vin, coalesce(vehicle_sk, '-1') AS vehicle_sk, complaint_type, complaint_channel,
    severity_level, to_timestamp(submit_time) AS submit_time, to_timestamp(accept_time) AS accept_time,
    to_timestamp(verify_time) AS verify_time, to_timestamp(resolve_time) AS resolve_time,
    to_timestamp(close_time) AS close_time, to_timestamp(callback_time) AS callback_time,
    to_timestamp(c.submit_time)::DATE AS submit_date, (c.accept_time - c.submit_time) / 3600 AS response_lag_hour,
    (c.close_time - c.submit_time) / 86400 AS handle_duration_day, status AS complaint_status, is_quality_issue,
    resolution_type, compensation_amount / 100 AS compensation_amount, user_satisfaction, is_escalated, handler_id,
    department, province, city, dt AS etl_date, update_time
FROM complaints c
LEFT JOIN dim_vehicle_daily v ON v.vin = c.vin AND to_timestamp(c.submit_time)::DATE BETWEEN start_date AND end_date
