-- uses: log_records
SELECT log_id, doc->>'user_id' AS user_id, doc->>'vin' AS vin,
    epoch_ms(try_cast(doc->>'submit_time' AS BIGINT))::TIMESTAMPTZ AS submit_time,
    doc->>'app_ver' AS app_ver, doc->>'phone_model' AS phone_model, doc->>'feedback_type' AS feedback_type,
    doc->>'content' AS content, json_transform(doc->'media_urls', '["VARCHAR"]') AS media_urls,
    try_cast(doc->>'$.geo_info.lat' AS DOUBLE) AS lat, try_cast(doc->>'$.geo_info.lon' AS DOUBLE) AS lon,
    doc->>'$.geo_info.city' AS city, dt
FROM log_records WHERE topic = 'app_feedback'
