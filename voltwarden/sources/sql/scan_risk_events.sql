-- uses: log_records
SELECT log_id, doc->>'vin' AS vin, epoch_ms(try_cast(doc->>'event_time' AS BIGINT))::TIMESTAMPTZ AS event_time,
    doc->>'risk_source' AS risk_source,
    CASE (doc->>'risk_type') WHEN 'RAPID_ACCEL' THEN 'HARD_ACCEL' WHEN 'NO_SEATBELT' THEN 'UNBUCKLED'
        ELSE doc->>'risk_type' END AS risk_type,
    try_cast(doc->>'$.metrics.start_speed' AS DOUBLE) AS start_speed,
    try_cast(doc->>'$.metrics.end_speed' AS DOUBLE) AS end_speed,
    try_cast(doc->>'$.metrics.g_value' AS DOUBLE) AS g_value,
    try_cast(doc->>'$.metrics.confidence' AS DOUBLE) AS confidence,
    try_cast(doc->>'$.metrics.duration_ms' AS INT) / 1000 AS duration_sec,
    try_cast(doc->>'$.location.lat' AS DOUBLE) AS lat, try_cast(doc->>'$.location.lon' AS DOUBLE) AS lon,
    doc->>'$.location.road_type' AS road_type, dt
FROM log_records WHERE topic = 'safety_risk'
