WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY msg_id) = 1 AS is_first,
        vin IN (SELECT vin FROM vehicle_master) AS is_known FROM telemetry
)
SELECT dt, count(*) AS row_cnt, count(*) - count(DISTINCT msg_id) AS repeated_cnt,
    count(*) FILTER (is_first AND (vin IS NULL OR collect_time IS NULL)) AS missing_key_cnt,
    count(*) FILTER (is_first AND length(vin) <> 17) AS bad_vin_cnt,
    count(vin) FILTER (is_first AND NOT is_known) AS unknown_vin_cnt,
    count(*) FILTER (is_first AND collect_time::DATE < dt) AS late_cnt,
    count(*) FILTER (is_first AND collect_time > receive_time) AS future_cnt,
    count(*) FILTER (is_first
        AND (0 IN (lat, lon) OR abs(lat) > 90e6 OR abs(lon) > 180e6 OR gps_status = 1)) AS invalid_gps_cnt,
    count(*) FILTER (is_first AND (total_voltage IS NULL OR soc IS NULL)) AS critical_null_cnt,
    count(*) FILTER (is_first AND coalesce(len(cell_volt_list), 0) = 0) AS no_cells_cnt,
    24 - count(DISTINCT hr) FILTER (hr IN [printf('%02d', h) FOR h IN range(24)]) AS missing_hour_cnt
FROM numbered GROUP BY dt
