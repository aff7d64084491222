-- uses: fact_alarms
WITH links AS (SELECT * FROM vehicle_links WHERE vin IS NOT NULL AND dt = (SELECT max(dt) FROM vehicle_links)),
members AS (
    SELECT DISTINCT grain, coalesce(member, 'Unknown') AS member, vin, category FROM (
        SELECT 'MODEL' AS grain, model_id AS member, vin, NULL AS category FROM vehicle_master
        WHERE dt = (SELECT max(dt) FROM vehicle_master)
        UNION ALL SELECT 'PACK_SUPPLIER', battery_pack.supplier_id, vin, 'BATTERY' FROM links WHERE kind = 'PACK'
        UNION ALL SELECT 'PACK_BATCH', battery_pack.production_batch, vin, 'BATTERY' FROM links WHERE kind = 'PACK'
        UNION ALL SELECT 'MOTOR_SUPPLIER', motor.supplier_id, vin, 'MOTOR' FROM links WHERE kind = 'MOTOR'
    )
)
SELECT grain, member, count(DISTINCT m.vin) AS vehicle_cnt, count(DISTINCT a.vin) AS faulty_vehicle_cnt,
    count(a.vin) AS fault_cnt,
    count(*) FILTER (fault_level = 3) AS severe_cnt, 100 * faulty_vehicle_cnt / vehicle_cnt AS faulty_rate,
    fault_cnt / vehicle_cnt AS faults_per_vehicle
FROM members m LEFT JOIN fact_alarms a ON a.vin = m.vin AND (category IS NULL OR category = fault_category)
GROUP BY grain, member
