-- uses: fact_battery_cells
WITH placed AS (
    SELECT vin, coalesce(battery_type, 'Unknown') AS battery_type, (5 * floor(soh / 5))::INT AS soh_band, soh
    FROM fact_battery_cells WHERE soh IS NOT NULL QUALIFY collect_time = max(collect_time) OVER (PARTITION BY vin)
),
bands AS (
    SELECT battery_type, soh_band, count(*) AS vehicle_cnt,
        100 * count(*) / sum(count(*)) OVER (PARTITION BY battery_type) AS vehicle_share, avg(soh) AS avg_soh
    FROM placed GROUP BY 1, 2
),
heat AS (
    SELECT placed.battery_type, soh_band, count(max_cell_temp) AS sample_cnt, avg(max_cell_temp) AS avg_max_temp,
        100 * avg((max_cell_temp > 55)::INT) AS over_temp_share
    FROM placed JOIN fact_battery_cells USING (vin) GROUP BY 1, 2
)
SELECT * FROM bands JOIN heat USING (battery_type, soh_band)
