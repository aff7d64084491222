-- uses: telemetry_samples
SELECT vin, collect_time, code AS rule_id, metric_name,
    CASE metric_name WHEN 'speed' THEN speed WHEN 'soc' THEN soc / 10 WHEN 'total_voltage' THEN total_voltage / 10
        WHEN 'abs_current' THEN abs(total_current - 10000) / 10 WHEN 'max_temp' THEN max_temp_value - 40
        WHEN 'temp_diff' THEN max_temp_value - min_temp_value
        WHEN 'voltage_diff' THEN (max_voltage_value - min_voltage_value) / 1000 END AS metric_value,
    threshold_value, severity_level, rule_version
FROM telemetry_samples JOIN (SELECT code, dt, unnest(alarm_rule) FROM code_books WHERE kind = 'RULE') USING (dt)
WHERE enable_status = 1 AND metric_value > threshold_value
