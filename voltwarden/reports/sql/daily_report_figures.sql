-- The daily safety report without the time of its run and its verdict.
-- uses: fleet_driving_kpis, fleet_battery_kpis, fleet_charging_kpis, fleet_alarm_kpis, fleet_complaint_kpis
SELECT stat_date,
    coalesce(COLUMNS('^(driving|battery|charging|alarm|complaint)_.*(cnt|total_mileage|total_energy)$'), 0),
    COLUMNS('^(driving|battery|charging|alarm|complaint)_(avg_.*|.*_km|.*_score|(abnormal|response_sla|resolve)_rate)$')
FROM fleet_driving_kpis FULL JOIN fleet_battery_kpis USING (stat_date) FULL JOIN fleet_charging_kpis USING (stat_date)
FULL JOIN fleet_alarm_kpis USING (stat_date) FULL JOIN fleet_complaint_kpis USING (stat_date)
