-- uses: decoded_samples
SELECT vin, vehicle_sk, collect_time, collect_date,
    max_voltage_system_no, max_voltage_cell_no, high_mv / 1000 AS max_voltage_value,
    min_voltage_system_no, min_voltage_cell_no, low_mv / 1000 AS min_voltage_value,
    (high_mv - low_mv) / 1000 AS voltage_diff,
    max_temp_system_no, max_temp_probe_no, hottest AS max_temp_value,
    min_temp_system_no, min_temp_probe_no, coldest AS min_temp_value, hottest - coldest AS temp_diff,
    pack_voltage, pack_current, soc, ((hottest > 60 OR temp_diff > 15) IS TRUE)::INT AS is_thermal_risk,
    ((high_mv - low_mv > 150) IS TRUE)::INT AS is_consistency_risk, etl_date
FROM (
    SELECT *, max_voltage_value AS high_mv, min_voltage_value AS low_mv,
        max_temp_value::DOUBLE - 40 AS hottest, min_temp_value::DOUBLE - 40 AS coldest
    FROM decoded_samples
)
WHERE high_mv IS NOT NULL
