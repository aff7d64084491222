-- uses: vehicle_running_daily, vehicle_behavior_daily, fact_accidents
WITH driving AS (
    SELECT stat_date, count(*) FILTER (trip_count > 0) AS active, round(sum(total_mileage), 1) AS mileage,
        sum(driving_duration_min) AS driven, sum(energy_consumption_kwh) AS energy, sum(total_risk_event_cnt) AS events,
        avg(coalesce(driving_score, 100)) AS score
    FROM vehicle_running_daily FULL JOIN vehicle_behavior_daily USING (vin, stat_date) GROUP BY 1
),
crashes AS (SELECT accident_date AS stat_date, count(*) AS crash_cnt FROM fact_accidents WHERE accident_date IS NOT NULL
    GROUP BY 1)
SELECT stat_date, coalesce(active, 0) AS driving_active_vehicle_cnt, coalesce(mileage, 0) AS driving_total_mileage,
    mileage / nullif(active, 0) AS avg_mileage_per_vehicle, coalesce(driven, 0)::BIGINT AS total_driving_duration_min,
    coalesce(energy, 0) AS total_energy_kwh, 100 * total_energy_kwh / nullif(mileage, 0) AS energy_per_100km,
    coalesce(events, 0)::BIGINT AS driving_total_risk_event_cnt,
    10000 * driving_total_risk_event_cnt / nullif(mileage, 0) AS driving_risk_event_per_10k_km,
    score AS driving_avg_score, coalesce(crash_cnt, 0) AS driving_accident_cnt
FROM driving FULL JOIN crashes USING (stat_date)
