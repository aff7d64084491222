-- Samples in physical units, with the vehicle of their day.
-- uses: telemetry_samples, dim_vehicle_daily
SELECT s.* REPLACE (
        odometer / 10 AS odometer, total_voltage / 10 AS total_voltage, pack_voltage / 10 AS pack_voltage,
        (total_current - 10000) / 10 AS total_current, (pack_current - 10000) / 10 AS pack_current,
        soc / 10 AS soc, soh / 10 AS soh, accelerator_pedal / 10 AS accelerator_pedal, lat / 1e6 AS lat,
        lon / 1e6 AS lon),
    [(probe - 40)::DOUBLE FOR probe IN probe_temp_list] AS probes,
    if(list_count(probes) = len(probes), list_avg(probes), NULL) AS mean_probe,
    hour(collect_time)::INT AS collect_hour, dt AS etl_date,
    coalesce(vehicle_sk, '-1') AS vehicle_sk, model_name, battery_type,
    region_name[:2] AS province_code, region_name[:4] AS city_code
FROM telemetry_samples s LEFT JOIN dim_vehicle_daily v ON v.vin = s.vin AND collect_date BETWEEN start_date AND end_date
