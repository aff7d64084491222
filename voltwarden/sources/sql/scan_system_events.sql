-- uses: log_records
SELECT log_id, doc->>'$.common.vin' AS vin, doc->>'$.common.msg_id' AS msg_id,
    epoch_ms(try_cast(doc->>'$.common.ts' AS BIGINT))::TIMESTAMPTZ AS event_time, doc->>'event_type' AS event_type,
    doc->>'$.login.iccid' AS iccid, doc->>'$.login.proto_ver' AS proto_ver,
    doc->>'$.login.sys_code' AS sys_code, doc->>'$.login.soft_ver' AS soft_ver,
    try_cast(doc->>'$.logout.serial_no' AS INT) AS serial_no,
    try_cast(doc->>'$.logout.duration' AS INT) AS duration_sec,
    try_cast(doc->>'$.error.err_code' AS INT) AS err_code,
    doc->>'$.error.err_msg' AS err_msg, doc->>'$.error.raw_log' AS raw_log, dt
FROM log_records WHERE topic = 'sys_event'
