-- uses: flatten_telemetry, log_records, logged_chargers
WITH tracks AS (
    SELECT f.*, r.line, doc, arrival_time, json_transform(doc->'bms', '{"max_vol_sys": "INT", "max_vol_code": "INT",
        "max_vol": "DOUBLE", "min_vol": "DOUBLE", "max_temp": "DOUBLE", "min_temp": "DOUBLE"}') AS bms
    FROM flatten_telemetry f JOIN log_records r USING (log_id) JOIN log_lines USING (log_id)
),
readings AS (
    SELECT log_id, list_name, try_cast(part->>'sys_seq' AS INT) AS subsystem, unnest(listed) AS reading,
        generate_subscripts(listed, 1)::INT AS place
    FROM (
        SELECT *, json_transform(part->list_name, '["DOUBLE"]') AS listed FROM (
            SELECT log_id, 'vol_list' AS list_name, unnest(doc->'$.cells[*]') AS part FROM tracks
            UNION ALL SELECT log_id, 'probe_list', unnest(doc->'$.temps[*]') FROM tracks
        )
    )
),
places AS (
    SELECT log_id,
        first(spot ORDER BY reading, subsystem NULLS FIRST, place) FILTER (list_name = 'vol_list') AS lowest,
        first(spot ORDER BY reading DESC, subsystem NULLS FIRST, place) FILTER (list_name = 'probe_list') AS hottest,
        first(spot ORDER BY reading, subsystem NULLS FIRST, place) FILTER (list_name = 'probe_list') AS coldest
    FROM (SELECT *, [subsystem, place] AS spot FROM readings WHERE reading IS NOT NULL) GROUP BY log_id
)
SELECT coalesce(msg_id, md5(line)) AS msg_id, vin, collect_time,
    coalesce(epoch_ms(try_cast(doc->>'$.common.receive_time' AS BIGINT))::TIMESTAMPTZ, arrival_time) AS receive_time,
    vehicle_status, charge_status, run_mode, try_cast(doc->>'$.vehicle.dc_status' AS INT) AS dc_status, speed,
    (odometer * 10)::BIGINT AS odometer, (total_voltage * 10)::INT AS total_voltage,
    (total_current * 10)::INT + 10000 AS total_current, (soc * 10)::INT AS soc, insulation_res,
    [{'motor_seq': m.seq, 'motor_status': m.status, 'controller_temp': round_even(m.ctrl_temp, 0) + 40,
        'motor_speed': m.rpm::INT, 'motor_torque': round_even(m.torque * 10, 0),
        'motor_temp': round_even(m.temp, 0) + 40, 'input_voltage': round_even(m.bus_vol * 10, 0),
        'dc_bus_current': round_even(m.bus_curr * 10, 0) + 10000}
        FOR m IN json_transform(doc->'motors', '[{"seq": "INT", "status": "TINYINT", "rpm": "DOUBLE",
            "torque": "DOUBLE", "temp": "DOUBLE", "ctrl_temp": "DOUBLE", "bus_vol": "DOUBLE", "bus_curr": "DOUBLE"}]')
    ] AS motors,
    (lat * 1e6)::BIGINT AS lat, (lon * 1e6)::BIGINT AS lon, gps_status, (pack_voltage * 10)::INT AS pack_voltage,
    (pack_current * 10)::INT + 10000 AS pack_current, (soh * 10)::INT AS soh,
    [(cell * 1000)::INT FOR cell IN cell_voltages] AS cell_volt_list,
    [probe::INT + 40 FOR probe IN cell_temps] AS probe_temp_list,
    (bms.max_vol * 1000)::INT AS max_voltage_value,
    bms.max_vol_sys AS max_voltage_system_no, bms.max_vol_code AS max_voltage_cell_no,
    (bms.min_vol * 1000)::INT AS min_voltage_value,
    lowest[1] AS min_voltage_system_no, lowest[2] AS min_voltage_cell_no,
    bms.max_temp::INT + 40 AS max_temp_value, hottest[1] AS max_temp_system_no, hottest[2] AS max_temp_probe_no,
    bms.min_temp::INT + 40 AS min_temp_value, coldest[1] AS min_temp_system_no, coldest[2] AS min_temp_probe_no,
    alarm_level, fault_codes, charger_id, station_id, strftime(arrival_time, '%H') AS hr, arrival_time::DATE AS dt
FROM tracks LEFT JOIN places USING (log_id) LEFT JOIN logged_chargers USING (log_id)
