-- uses: vehicle_snapshots
SELECT md5(vin || '2020-01-01') AS vehicle_sk, * EXCLUDE (dt), DATE '2020-01-01' AS start_date,
    DATE '9999-12-31' AS end_date
FROM vehicle_snapshots WHERE dt = (SELECT min(dt) FROM vehicle_master)
