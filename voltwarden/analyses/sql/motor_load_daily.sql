-- uses: telemetry_samples
SELECT vin, collect_date AS stat_date, motor_seq, count(*) AS sample_cnt, max(motor_speed) AS max_motor_speed,
    max(motor_torque) / 10 AS max_torque, 100 * avg((motor_torque < 0)::INT) AS braking_share,
    max(controller_temp) - 40 AS max_controller_temp, max(motor_temp) - 40 AS max_motor_temp,
    avg(motor_temp) - 40 AS avg_motor_temp,
    avg(motor_temp) - min(avg(motor_temp)) OVER (PARTITION BY vin, collect_date) AS temp_above_coolest
FROM (SELECT vin, collect_date, unnest(motors, recursive := true) FROM telemetry_samples WHERE length(vin) = 17)
WHERE motor_seq IS NOT NULL GROUP BY vin, collect_date, motor_seq
