WITH days AS (
    SELECT unnest(generate_series(min(arrival_time::DATE), max(arrival_time::DATE), INTERVAL 1 DAY))::DATE AS dt
    FROM log_lines
),
topic_days AS (
    SELECT dt, unnest(['vehicle_track', 'sys_event', 'safety_risk', 'charging_session', 'app_feedback']) AS topic
    FROM days
),
folders AS (
    SELECT topic, dt, unnest(if(topic = 'vehicle_track', [printf('%02d', h) FOR h IN range(24)], ['ALL'])) AS hr
    FROM topic_days
),
landed AS (
    SELECT topic, arrival_time::DATE AS dt, if(topic = 'vehicle_track', strftime(arrival_time, '%H'), 'ALL') AS hr,
        regexp_replace(coalesce(line, ''), '[\r\n]', ' ', 'g') AS line
    FROM log_lines
)
SELECT topic, dt, hr, if(count(line) > 0, 'LOADED', 'MISSING') AS status, count(line) AS line_cnt,
    count(*) FILTER (json_type(CASE WHEN json_valid(line) THEN line END) = 'OBJECT') AS record_cnt
FROM folders LEFT JOIN landed USING (topic, dt, hr)
GROUP BY topic, dt, hr
