-- uses: flagged_cells, fact_alarms
WITH marked AS (
    SELECT *, 1 IN (is_voltage_abnormal, is_temp_abnormal, thermal, uneven) AS abnormal,
        count(*) FILTER (NOT abnormal) OVER (PARTITION BY vin, collect_date ORDER BY collect_time) AS normal_so_far
    FROM flagged_cells
),
abnormal AS (SELECT *, count(*) OVER (PARTITION BY vin, collect_date, normal_so_far) AS run_length FROM marked
    WHERE abnormal),
raised AS (
    SELECT vin, alarm_date AS collect_date, count(*) FILTER (fault_hex_code IN ('0x1A05', '0x1A06')) AS insulation,
        bool_or(fault_category = 'BATTERY') AS battery
    FROM fact_alarms GROUP BY 1, 2
)
SELECT vin, collect_date AS stat_date, sum(is_voltage_abnormal)::BIGINT AS voltage_abnormal_cnt,
    sum(is_temp_abnormal)::BIGINT AS temp_abnormal_cnt, sum(thermal)::BIGINT AS thermal_risk_cnt,
    sum(uneven)::BIGINT AS consistency_risk_cnt, coalesce(max(insulation), 0) AS insulation_fault_cnt,
    count(*) // 2 AS total_abnormal_duration_min, max(run_length) // 2 AS max_continuous_abnormal_min,
    max(voltage_diff) AS max_voltage_diff_value, max(max_cell_temp) AS max_temp_value,
    (bool_or(battery) IS TRUE)::INT AS is_alarm_triggered
FROM abnormal LEFT JOIN raised USING (vin, collect_date) GROUP BY 1, 2
