-- uses: decoded_samples, fact_charge_sessions
SELECT vin, vehicle_sk,
    (SELECT session_id FROM fact_charge_sessions c
        WHERE c.vin = s.vin AND plug_in_time <= collect_time AND (collect_time < pull_out_time) IS NOT FALSE
        ORDER BY plug_in_time DESC, session_id DESC LIMIT 1) AS session_id,
    charger_id, station_id, station_name, collect_time, collect_date, total_voltage AS charging_voltage,
    total_current AS charging_current, total_voltage * abs(total_current) / 1000 AS charging_power, soc, pack_voltage,
    pack_current, list_max(probes) AS max_cell_temp, mean_probe AS avg_cell_temp, bms_charge_status, charge_status,
    s.lat, s.lon, ((list_max(probes) > 50) IS TRUE)::INT AS is_over_temp,
    ((abs(total_current) > 200) IS TRUE)::INT AS is_over_current, etl_date
FROM decoded_samples s LEFT JOIN charge_stations USING (station_id, dt)
WHERE charger_id IS NOT NULL AND charge_status IN (1, 2)
