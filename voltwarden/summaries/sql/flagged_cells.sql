-- Cell samples with the risk flags of the extremes reported at the same instant.
-- uses: fact_battery_cells, fact_battery_extremes
SELECT cells.*, coalesce(is_thermal_risk, 0) AS thermal, coalesce(is_consistency_risk, 0) AS uneven
FROM fact_battery_cells cells LEFT JOIN fact_battery_extremes USING (vin, collect_time)
