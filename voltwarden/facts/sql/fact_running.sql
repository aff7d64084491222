-- uses: decoded_samples
SELECT vin, vehicle_sk, model_name, battery_type, province_code, city_code, collect_time, collect_date, collect_hour,
    vehicle_status, charge_status, run_mode, speed, odometer, total_voltage, total_current, soc, dc_status,
    gear_position, insulation_res, accelerator_pedal, brake_pedal_status,
    motor.motor_speed AS main_motor_speed, motor.motor_torque / 10 AS main_motor_torque,
    motor.motor_temp - 40 AS main_motor_temp, motor.controller_temp - 40 AS main_controller_temp, lat, lon, gps_status,
    ((drifted OR abs(lon) > 180 OR gps_status = 1) IS NOT TRUE)::INT AS is_valid_gps,
    if(drifted, 'GPS_DRIFT', if(total_voltage + soc IS NULL, 'CRITICAL_FIELD_NULL', 'NORMAL')) AS data_quality_flag,
    etl_date
FROM (SELECT *, motors[1] AS motor, 0 IN (lat, lon) OR abs(lat) > 90 AS drifted FROM decoded_samples)
WHERE length(vin) = 17
