-- uses: decoded_samples
WITH packs AS (
    SELECT vin, dt, link_id AS battery_pack_code, battery_pack.cell_count FROM vehicle_links WHERE kind = 'PACK'
    QUALIFY link_id = max(link_id) OVER (PARTITION BY vin, dt)
),
readings AS (
    SELECT *, list_max(cell_volt_list) AS high_mv, list_min(cell_volt_list) AS low_mv,
        list_max(probes) AS max_cell_temp, list_min(probes) AS min_cell_temp
    FROM decoded_samples WHERE len(cell_volt_list) > 0
)
SELECT vin, vehicle_sk, battery_pack_code, battery_type, cell_count, collect_time, collect_date,
    [cell / 1000 FOR cell IN cell_volt_list] AS cell_voltages, probes AS cell_temps,
    high_mv / 1000 AS max_cell_voltage, low_mv / 1000 AS min_cell_voltage, (high_mv - low_mv) / 1000 AS voltage_diff,
    if(list_count(cell_volt_list) = len(cell_volt_list), list_avg(cell_volt_list) / 1000, NULL) AS avg_cell_voltage,
    max_cell_temp, min_cell_temp, max_cell_temp - min_cell_temp AS temp_diff, mean_probe AS avg_temp,
    pack_voltage, pack_current, soc, soh, ((high_mv - low_mv > 100) IS TRUE)::INT AS is_voltage_abnormal,
    ((max_cell_temp > 55 OR temp_diff > 10) IS TRUE)::INT AS is_temp_abnormal, etl_date
FROM readings LEFT JOIN packs USING (vin, dt)
