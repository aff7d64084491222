-- uses: monitored_sessions
SELECT session_id, vin, station_id, plug_in_time, session_status, avg_power, coalesce(all_samples, 0) AS sample_cnt,
    coalesce(hot_samples, 0)::BIGINT AS over_temp_cnt, coalesce(strong_samples, 0)::BIGINT AS over_current_cnt,
    peak_power AS max_charging_power, peak_temp AS max_temp_during_charge
FROM monitored_sessions
