-- uses: flagged_cells
SELECT vin, max(COLUMNS(['vehicle_sk', 'battery_pack_code', 'battery_type'])), collect_date AS stat_date,
    avg(pack_voltage) AS avg_pack_voltage, avg(voltage_diff) AS avg_voltage_diff, max(voltage_diff) AS max_voltage_diff,
    count(*) FILTER (is_voltage_abnormal = 1) AS voltage_abnormal_cnt,
    voltage_abnormal_cnt // 2 AS voltage_abnormal_duration_min,
    avg(max_cell_temp) AS avg_max_temp, max(max_cell_temp) AS max_temp_value, avg(temp_diff) AS avg_temp_diff,
    max(temp_diff) AS max_temp_diff, count(*) FILTER (is_temp_abnormal = 1) AS temp_abnormal_cnt,
    count(*) FILTER (max_cell_temp > 55) AS over_temp_cnt, avg(soc) AS avg_soc, min(soc) AS min_soc,
    avg(soh) AS avg_soh,
    1000 * (arg_min(soh, collect_time) - arg_max(soh, collect_time)) AS soh_degradation_rate,
    100 - 150 * avg_voltage_diff - avg_temp_diff AS consistency_score,
    max(thermal) AS is_thermal_risk, max(uneven) AS is_consistency_risk, count(*) AS sample_cnt
FROM flagged_cells GROUP BY vin, collect_date
