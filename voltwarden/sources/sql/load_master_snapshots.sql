WITH ids AS (
    SELECT 'vehicle' AS master_name, dt, vin AS id FROM vehicle_master
    UNION ALL SELECT 'user', dt, user_id FROM user_master
    UNION ALL SELECT 'station', dt, station_id FROM charge_stations
    UNION ALL SELECT 'pile', dt, pile_id FROM charge_piles
    UNION ALL SELECT lower(kind), dt, link_id FROM vehicle_links WHERE kind IN ('OWNER', 'SIM', 'PACK', 'MOTOR')
    UNION ALL SELECT lower(kind), dt, code FROM code_books WHERE kind IN ('MODEL', 'SUPPLIER', 'FAULT', 'RULE')
),
snapshots AS (
    SELECT master_name, dt, list(id) AS today,
        coalesce(lag(list(id)) OVER (PARTITION BY master_name ORDER BY dt), []) AS earlier
    FROM ids GROUP BY master_name, dt
)
SELECT master_name, dt, len(today) AS row_cnt,
    len(today) - len(list_intersect(today, earlier)) AS added_cnt,
    len(earlier) - len(list_intersect(today, earlier)) AS removed_cnt
FROM snapshots
