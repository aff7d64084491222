-- uses: scan_system_events
WITH events AS (
    SELECT * FROM scan_system_events
    WHERE vin IS NOT NULL AND event_time IS NOT NULL AND event_type IN ('LOGIN', 'LOGOUT', 'ERROR')
    QUALIFY log_id = max(log_id) OVER (PARTITION BY vin, event_time, event_type)
),
logins AS (SELECT vin, event_time, soft_ver FROM events WHERE event_type = 'LOGIN' AND soft_ver IS NOT NULL)
SELECT coalesce(l.soft_ver, 'Unknown') AS soft_ver, count(DISTINCT e.vin) AS vehicle_cnt,
    count(*) FILTER (event_type = 'LOGIN') AS login_cnt, count(*) FILTER (event_type = 'LOGOUT') AS logout_cnt,
    count(*) FILTER (event_type = 'ERROR') AS error_cnt,
    100 * error_cnt / nullif(login_cnt, 0) AS errors_per_100_logins,
    avg(duration_sec / 60) FILTER (event_type = 'LOGOUT' AND duration_sec > 0) AS avg_connection_min
FROM events e ASOF LEFT JOIN logins l ON l.vin = e.vin AND l.event_time <= e.event_time
GROUP BY 1
