-- uses: log_records
SELECT log_id, doc->>'session_id' AS session_id, doc->>'vin' AS vin, doc->>'station_id' AS station_id,
    epoch_ms(try_cast(doc->>'start_time' AS BIGINT))::TIMESTAMPTZ AS start_time,
    epoch_ms(try_cast(doc->>'end_time' AS BIGINT))::TIMESTAMPTZ AS end_time,
    trunc((epoch_ms(end_time) - epoch_ms(start_time)) / 60000)::BIGINT AS charge_duration_min,
    try_cast(doc->>'start_soc' AS DOUBLE) AS start_soc, try_cast(doc->>'end_soc' AS DOUBLE) AS end_soc,
    try_cast(doc->>'energy_charged' AS DOUBLE) AS energy_charged, try_cast(doc->>'stop_reason' AS INT) AS stop_reason,
    CASE WHEN stop_reason = 3 THEN 'ABNORMAL' WHEN stop_reason IN (1, 2, 4) THEN 'COMPLETED'
        ELSE 'UNKNOWN' END AS session_status,
    try_cast(doc->>'max_temp_during' AS DOUBLE) AS max_temp_during, try_cast(doc->>'avg_curr' AS DOUBLE) AS avg_curr, dt
FROM log_records WHERE topic = 'charging_session'
