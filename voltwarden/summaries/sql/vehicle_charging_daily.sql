-- uses: monitored_sessions
SELECT vin, vehicle_sk, plug_in_date AS stat_date, count(*) AS charge_session_cnt,
    count(*) FILTER (session_status = 'COMPLETED') AS completed_session_cnt,
    count(*) FILTER (session_status = 'ABNORMAL') AS abnormal_session_cnt,
    100 * abnormal_session_cnt / charge_session_cnt AS abnormal_rate, sum(charged_energy) AS total_charged_energy,
    sum(charge_duration_min)::BIGINT AS total_charge_duration_min, avg(charged_energy) AS avg_charged_energy,
    trunc(avg(charge_duration_min))::BIGINT AS avg_charge_duration_min, avg(soc_gain) AS avg_soc_gain,
    avg(avg_power) AS avg_charging_power, max(peak_power) AS max_charging_power,
    coalesce(sum(hot_samples), 0)::BIGINT AS over_temp_cnt,
    coalesce(sum(strong_samples), 0)::BIGINT AS over_current_cnt,
    max(peak_temp) AS max_temp_during_charge, count(*) FILTER (avg_power > 50) AS fast_charge_cnt,
    count(*) FILTER (avg_power <= 50) AS slow_charge_cnt,
    100 * fast_charge_cnt / charge_session_cnt AS fast_charge_ratio
FROM monitored_sessions WHERE vin IS NOT NULL AND plug_in_date IS NOT NULL GROUP BY 1, 2, 3
