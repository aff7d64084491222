-- uses: telemetry_samples
WITH points AS (SELECT vin, collect_time, lat / 1e6 AS lat, lon / 1e6 AS lon FROM telemetry_samples
    WHERE len(fault_codes) > 0),
winners AS (
    SELECT * FROM points LEFT JOIN admin_regions
        ON region_level IN (1, 2, 3) AND min_lat <= lat AND lat < max_lat AND min_lon <= lon AND lon < max_lon
    QUALIFY row_number() OVER (PARTITION BY vin, collect_time ORDER BY region_level DESC, region_id) = 1
)
SELECT vin, collect_time, lat, lon, coalesce(w.region_id, '-1') AS region_id, w.region_name,
    CASE 2 WHEN w.region_level THEN w.region_name WHEN p.region_level THEN p.region_name
        WHEN g.region_level THEN g.region_name END AS city,
    CASE 1 WHEN w.region_level THEN w.region_name WHEN p.region_level THEN p.region_name
        WHEN g.region_level THEN g.region_name END AS province
FROM winners w LEFT JOIN admin_regions p ON p.region_id = w.parent_id
LEFT JOIN admin_regions g ON g.region_id = p.parent_id
