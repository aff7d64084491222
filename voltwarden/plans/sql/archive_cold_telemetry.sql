SELECT event_date, if(event_date < today - 365, 'COLD', 'HOT') AS tier, count(*) AS row_cnt,
    count(DISTINCT vin) AS vehicle_cnt
FROM (SELECT vin, coalesce(collect_time::DATE, dt) AS event_date, max(dt) OVER () AS today FROM telemetry)
GROUP BY 1, 2
