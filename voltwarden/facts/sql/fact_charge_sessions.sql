-- uses: dim_vehicle_daily
WITH sessions AS (
    SELECT *, plug_in_time::DATE AS plug_in_date, floor(epoch(plug_in_time)) AS plugged,
        floor(epoch(start_charge_time)) AS started,
        floor(epoch(end_charge_time)) AS ended, floor(epoch(pull_out_time)) AS pulled
    FROM charge_sessions WHERE session_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY dt DESC, log_id DESC) = 1
)
SELECT session_id, s.vin, coalesce(vehicle_sk, '-1') AS vehicle_sk, user_id, pile_id, station_id, station_name, lat,
    lon,
    region_code[:2] AS province, region_code[:4] AS city,
    plug_in_time, start_charge_time, end_charge_time, pull_out_time, plug_in_date,
    trunc((started - plugged) / 60)::BIGINT AS wait_duration_min,
    trunc((ended - started) / 60)::BIGINT AS charge_duration_min,
    trunc((pulled - plugged) / 60)::BIGINT AS total_duration_min,
    start_soc / 10 AS start_soc, end_soc / 10 AS end_soc, (s.end_soc - s.start_soc) / 10 AS soc_gain,
    charged_energy / 100 AS charged_energy, charged_amount / 100 AS charged_amount,
    if(ended > started, s.charged_energy * 36 / (ended - started), NULL) AS avg_power,
    coalesce(MAP {1: 'CHARGING', 2: 'COMPLETED', 3: 'ABNORMAL', 4: 'PAID'}[s.session_status],
        'UNKNOWN') AS session_status,
    stop_reason, ((s.session_status = 3) IS TRUE)::INT AS is_abnormal_stop, dt AS etl_date
FROM sessions s
LEFT JOIN charge_stations USING (station_id, dt)
LEFT JOIN dim_vehicle_daily v ON v.vin = s.vin AND plug_in_date BETWEEN start_date AND end_date
