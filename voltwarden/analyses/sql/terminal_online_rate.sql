-- uses: scan_system_events
WITH events AS (
    SELECT *, event_time::DATE AS stat_date FROM scan_system_events
    WHERE vin IS NOT NULL AND event_time IS NOT NULL AND event_type IN ('LOGIN', 'LOGOUT', 'ERROR')
    QUALIFY log_id = max(log_id) OVER (PARTITION BY vin, event_time, event_type)
),
connections AS (
    SELECT vin, epoch_ms(event_time) AS ends, ends - 1000 * duration_sec::BIGINT AS begins
    FROM events WHERE event_type = 'LOGOUT' AND duration_sec > 0
),
uncovered AS (
    SELECT vin, ends, greatest(begins, max(ends) OVER (
        PARTITION BY vin ORDER BY begins, ends ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) AS since
    FROM connections QUALIFY since < ends
),
pieces AS (
    SELECT vin, epoch_ms(midnight)::DATE AS stat_date,
        least(ends, midnight + 86400000) - greatest(since, midnight) AS millis
    FROM (SELECT *, unnest(range(since // 86400000 * 86400000, ends, 86400000)) AS midnight FROM uncovered)
)
SELECT vin, stat_date, coalesce(sum(millis), 0) / 1000 AS online_sec, online_sec / 864 AS online_rate,
    count(*) FILTER (event_type = 'LOGIN') AS login_cnt, count(*) FILTER (event_type = 'LOGOUT') AS logout_cnt,
    count(*) FILTER (event_type = 'ERROR') AS error_cnt
FROM (SELECT vin, stat_date, event_type FROM events UNION ALL BY NAME SELECT * FROM pieces) GROUP BY vin, stat_date
