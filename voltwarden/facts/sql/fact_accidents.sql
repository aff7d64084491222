-- uses: standing_records, dim_vehicle_daily
WITH accidents AS (
    SELECT record_id AS report_id, doc, doc->>'vin' AS vin,
        if(regexp_full_match(doc->>'accident_time', '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d'),
            try_strptime(doc->>'accident_time', '%Y-%m-%d %H:%M:%S'), NULL)::TIMESTAMPTZ AS accident_time,
        if(regexp_full_match(doc->>'location', '-?\d+(\.\d+)?,-?\d+(\.\d+)?'), split(doc->>'location', ','),
            NULL) AS place
    FROM standing_records WHERE source_table = 'accident_report'
)
SELECT report_id, a.vin, coalesce(vehicle_sk, '-1') AS vehicle_sk, model_name, owner_id, region_name[:4] AS city_code,
    accident_time, accident_time::DATE AS accident_date, doc->>'accident_level' AS accident_level,
    doc->>'road_condition' AS road_condition, doc->>'weather' AS weather, try_cast(doc->>'is_fire' AS INT) AS is_fire,
    try_cast(doc->>'casualties' AS INT) AS casualties, place[2]::DOUBLE AS lat, place[1]::DOUBLE AS lon
FROM accidents a LEFT JOIN dim_vehicle_daily v ON v.vin = a.vin AND accident_time::DATE BETWEEN start_date AND end_date
