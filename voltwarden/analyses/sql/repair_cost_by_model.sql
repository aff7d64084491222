-- uses: standing_records, dim_vehicle_daily
WITH repairs AS (
    SELECT doc->>'vin' AS vin, try_cast(doc->>'cost' AS DOUBLE) AS price,
        [if(regexp_full_match(written, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d'), try_strptime(written, '%Y-%m-%d %H:%M:%S'),
            NULL)
            FOR written IN [doc->>'repair_start_time', doc->>'repair_end_time']] AS times,
        list_distinct([trim(piece, ' ') FOR piece IN split(doc->>'repair_parts_list', ',') IF trim(piece,
            ' ') <> '']) AS listed,
        if(len(listed) > 0, listed, ['Unknown']) AS spares
    FROM standing_records WHERE source_table = 'maintenance_order'
)
SELECT coalesce(model_name, 'Unknown') AS model_name, spare, count(*) AS order_cnt,
    count(DISTINCT r.vin) AS vehicle_cnt,
    sum(coalesce(price, 0) / len(spares)) AS total_cost,
    avg((epoch(times[2]) - epoch(times[1])) / 3600) AS avg_repair_hours
FROM (SELECT *, unnest(spares) AS spare FROM repairs WHERE list_count(times) = 2) r
LEFT JOIN dim_vehicle_daily v ON v.vin = r.vin AND times[1]::DATE BETWEEN start_date AND end_date
GROUP BY 1, 2
