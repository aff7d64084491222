-- uses: vehicle_snapshots
WITH openings AS (
    SELECT *, if(dt = min(dt) OVER (), DATE '2020-01-01', dt) AS start_date
    FROM (SELECT *, [coalesce(plate_no, ''), coalesce(owner_id, ''), coalesce(iccid, '')] AS tracked
        FROM vehicle_snapshots)
    QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY vin ORDER BY dt)
)
SELECT md5(vin || start_date::VARCHAR) AS vehicle_sk, * EXCLUDE (dt, tracked),
    coalesce(lead(start_date) OVER (PARTITION BY vin ORDER BY dt) - 1, DATE '9999-12-31') AS end_date
FROM openings
