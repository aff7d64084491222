-- uses: decoded_samples
WITH raised AS (SELECT *, unnest(fault_codes) AS code FROM decoded_samples),
dictionary AS (
    SELECT code, dt, unnest(fault),
        coalesce(MAP {'BMS': 'BATTERY', 'MCU': 'MOTOR', 'VCU': 'VEHICLE'}[fault.system_module],
            'OTHER') AS fault_category
    FROM code_books WHERE kind = 'FAULT'
)
SELECT md5(vin || strftime(collect_time, '%Y-%m-%d %H:%M:%S.%f') || code) AS alarm_record_id, vin, vehicle_sk,
    model_name,
    collect_time AS alarm_time, collect_date AS alarm_date, collect_hour AS alarm_hour, code AS fault_hex_code,
    alarm_level AS fault_level, alarm_level, description AS fault_name, fault_category, solution_guide,
    is_safety_related,
    speed, soc, total_voltage, total_current, list_max(probes) AS max_temp, lat, lon, etl_date
FROM raised LEFT JOIN dictionary USING (code, dt)
