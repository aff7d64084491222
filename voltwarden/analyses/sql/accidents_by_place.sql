-- uses: fact_accidents
WITH winners AS (
    SELECT * FROM fact_accidents LEFT JOIN admin_regions
        ON region_level IN (1, 2, 3) AND min_lat <= lat AND lat < max_lat AND min_lon <= lon AND lon < max_lon
    QUALIFY row_number() OVER (PARTITION BY report_id ORDER BY region_level DESC, region_id) = 1
),
placed AS (
    SELECT w.* EXCLUDE (region_id, region_name), CASE level WHEN w.region_level THEN w.region_id
        WHEN p.region_level THEN p.region_id WHEN g.region_level THEN g.region_id END AS place_id
    FROM (SELECT *, unnest(['PROVINCE', 'CITY', 'DISTRICT']) AS grain, unnest([1, 2, 3]) AS level FROM winners) w
    LEFT JOIN admin_regions p ON p.region_id = w.parent_id
    LEFT JOIN admin_regions g ON g.region_id = p.parent_id
)
SELECT grain, coalesce(place_id, '-1') AS region_id, region_name,
    coalesce(strftime(accident_date, '%Y-%m'), 'Unknown') AS accident_month, count(*) AS accident_cnt,
    count(DISTINCT vin) AS vehicle_cnt, count(*) FILTER (accident_level = 'MINOR') AS minor_cnt,
    count(*) FILTER (accident_level = 'MAJOR') AS major_cnt, count(*) FILTER (is_fire = 1) AS fire_cnt,
    coalesce(sum(casualties), 0)::BIGINT AS casualty_cnt
FROM placed LEFT JOIN admin_regions r ON r.region_id = place_id GROUP BY 1, 2, 3, 4
