-- uses: fact_charge_sessions
WITH days AS (
    SELECT station_id, plug_in_date AS dt, count(DISTINCT vin) AS vehicles, count(*) AS sessions,
        count(*) FILTER (session_status = 'COMPLETED') AS completed,
        count(*) FILTER (session_status = 'ABNORMAL') AS abnormal,
        coalesce(sum(charged_energy), 0) AS energy, coalesce(sum(charged_amount), 0) AS revenue,
        sum(greatest(charge_duration_min, 0)) / 60 AS busy_hours, avg(avg_power) AS mean_power
    FROM fact_charge_sessions WHERE station_id IS NOT NULL AND plug_in_date IS NOT NULL GROUP BY 1, 2
),
clock_hours AS (SELECT station_id, dt, epoch_us(dt) + 3600000000 * unnest(range(24)) AS opens FROM days),
loads AS (
    SELECT station_id, dt, sum(greatest(0,
        least(epoch_us(end_charge_time), opens + 3600000000) - greatest(epoch_us(start_charge_time),
            opens))) / 1e6 AS busy
    FROM clock_hours JOIN fact_charge_sessions USING (station_id)
    WHERE end_charge_time > start_charge_time GROUP BY station_id, dt, opens
),
peaks AS (SELECT station_id, dt, max(busy) AS peak FROM loads GROUP BY 1, 2),
faulty AS (SELECT station_id, dt, count(*) AS piles FROM charge_piles WHERE status = 3 GROUP BY 1, 2)
SELECT station_id, station_name, region_code[:2] AS province, region_code[:4] AS city, dt AS stat_date,
    vehicles AS service_vehicle_cnt, sessions AS total_session_cnt, completed AS completed_session_cnt,
    abnormal AS abnormal_session_cnt, energy AS total_charged_energy, revenue AS total_revenue,
    revenue / sessions AS avg_revenue_per_session, pile_count, busy_hours AS total_charge_duration_hour,
    if(pile_count > 0, 100 * busy_hours / (24 * pile_count), NULL) AS avg_pile_utilization,
    if(pile_count > 0, 100 * coalesce(peak, 0) / (3600 * pile_count), NULL) AS peak_hour_utilization,
    100 * abnormal / sessions AS abnormal_rate, coalesce(piles, 0) AS fault_pile_cnt, mean_power AS avg_charging_power
FROM days LEFT JOIN charge_stations USING (station_id, dt)
LEFT JOIN peaks USING (station_id, dt) LEFT JOIN faulty USING (station_id, dt)
