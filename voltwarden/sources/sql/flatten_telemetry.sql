-- uses: log_records
WITH tracks AS (SELECT * FROM log_records WHERE topic = 'vehicle_track'),
subsystems AS (
    SELECT log_id, 'vol_list' AS list_name, unnest(doc->'$.cells[*]') AS part,
        generate_subscripts(doc->'$.cells[*]', 1) AS place FROM tracks
    UNION ALL
    SELECT log_id, 'probe_list', unnest(doc->'$.temps[*]'), generate_subscripts(doc->'$.temps[*]', 1) FROM tracks
),
joined AS (
    SELECT log_id, list_name, flatten(list(json_transform(part->list_name, '["DOUBLE"]')
        ORDER BY try_cast(part->>'sys_seq' AS INT) NULLS LAST, place)) AS readings
    FROM subsystems GROUP BY ALL
)
SELECT t.log_id, doc->>'$.common.vin' AS vin, doc->>'$.common.msg_id' AS msg_id,
    epoch_ms(try_cast(doc->>'$.common.collect_time' AS BIGINT))::TIMESTAMPTZ AS collect_time,
    try_cast(doc->>'$.vehicle.status' AS INT) AS vehicle_status,
    try_cast(doc->>'$.vehicle.charge_status' AS INT) AS charge_status,
    try_cast(doc->>'$.vehicle.run_mode' AS INT) AS run_mode,
    try_cast(doc->>'$.vehicle.speed' AS DOUBLE) AS speed,
    try_cast(doc->>'$.vehicle.odometer' AS DOUBLE) AS odometer,
    try_cast(doc->>'$.vehicle.total_voltage' AS DOUBLE) AS total_voltage,
    try_cast(doc->>'$.vehicle.total_current' AS DOUBLE) AS total_current,
    try_cast(doc->>'$.vehicle.soc' AS DOUBLE) AS soc,
    try_cast(doc->>'$.vehicle.insulation_r' AS INT) AS insulation_res,
    try_cast(doc->>'$.location.lat' AS DOUBLE) AS lat,
    try_cast(doc->>'$.location.lon' AS DOUBLE) AS lon,
    try_cast(doc->>'$.location.gps_status' AS INT) AS gps_status,
    try_cast(doc->>'$.bms.pack_vol' AS DOUBLE) AS pack_voltage,
    try_cast(doc->>'$.bms.pack_curr' AS DOUBLE) AS pack_current,
    try_cast(doc->>'$.bms.sxh' AS DOUBLE) AS soh,
    try_cast(doc->>'$.alarm.max_level' AS INT) AS alarm_level,
    doc->>'$.alarm.alarm_bits' AS alarm_bits,
    json_transform(doc->'$.alarm.fault_codes', '["VARCHAR"]') AS fault_codes,
    try_cast(doc->>'$.charging.chg_temp' AS DOUBLE) AS chg_temp,
    coalesce(json_array_length(doc, '$.motors'), 0)::INT AS motor_cnt,
    try_cast(doc->>'$.motors[0].rpm' AS DOUBLE) AS main_motor_speed,
    try_cast(doc->>'$.motors[0].temp' AS DOUBLE) AS main_motor_temp,
    coalesce(volts.readings, []) AS cell_voltages, coalesce(probes.readings, []) AS cell_temps
FROM tracks t
LEFT JOIN joined volts ON volts.log_id = t.log_id AND volts.list_name = 'vol_list'
LEFT JOIN joined probes ON probes.log_id = t.log_id AND probes.list_name = 'probe_list'
