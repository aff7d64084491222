-- uses: flagged_cells
SELECT collect_date AS stat_date, count(DISTINCT vin) AS battery_monitored_vehicle_cnt,
    count(DISTINCT vin) FILTER (1 IN (is_voltage_abnormal, is_temp_abnormal)) AS battery_abnormal_vehicle_cnt,
    count(DISTINCT vin) FILTER (thermal = 1) AS battery_thermal_risk_cnt, avg(max_cell_temp) AS battery_avg_max_temp,
    avg(voltage_diff) AS battery_avg_voltage_diff, avg(soh) AS battery_avg_soh, avg(soc) AS avg_soc,
    count(*) FILTER (max_cell_temp > 55) AS battery_over_temp_cnt,
    count(*) FILTER (is_voltage_abnormal = 1) AS voltage_abnormal_cnt,
    count(*) FILTER (temp_diff > 10) AS temp_diff_abnormal_cnt
FROM flagged_cells GROUP BY 1
