-- uses: vehicle_running_daily, vehicle_behavior_daily
SELECT vin, stat_date, min(stat_date) OVER so_far AS first_date, count(trip_count) OVER so_far AS active_days_td,
    sum(coalesce(total_mileage, 0)) OVER so_far AS mileage_td,
    (sum(coalesce(driving_duration_min, 0)) OVER so_far)::BIGINT AS driving_min_td,
    sum(coalesce(energy_consumption_kwh, 0)) OVER so_far AS energy_kwh_td,
    (sum(coalesce(total_risk_event_cnt, 0)) OVER so_far)::BIGINT AS risk_event_cnt_td
FROM vehicle_running_daily FULL JOIN vehicle_behavior_daily USING (vin, stat_date)
WINDOW so_far AS (PARTITION BY vin ORDER BY stat_date)
