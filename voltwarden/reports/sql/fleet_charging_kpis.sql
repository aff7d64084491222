-- uses: monitored_sessions
SELECT plug_in_date AS stat_date, count(*) AS charging_total_session_cnt, count(DISTINCT vin) AS charging_vehicle_cnt,
    count(*) / count(DISTINCT vin) AS sessions_per_vehicle,
    count(*) FILTER (session_status = 'ABNORMAL') AS charging_abnormal_cnt,
    100 * charging_abnormal_cnt / count(*) AS charging_abnormal_rate,
    coalesce(sum(charged_energy), 0) AS charging_total_energy,
    coalesce(sum(hot_samples), 0)::BIGINT AS charging_over_temp_cnt, avg(avg_power) AS charging_avg_power,
    avg(charge_duration_min) AS avg_charge_duration_min
FROM monitored_sessions WHERE vin IS NOT NULL AND plug_in_date IS NOT NULL GROUP BY 1
