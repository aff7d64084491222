WITH reports AS (
    SELECT vin, collect_time, receive_time, msg_id, speed, odometer, dt, collect_time::DATE AS stat_date
    FROM telemetry WHERE collect_time IS NOT NULL AND length(vin) = 17
),
kept AS (
    SELECT * FROM (SELECT *, unnest(['published', 'restated']) AS side FROM reports)
    WHERE side = 'restated' OR dt <= stat_date
    QUALIFY row_number() OVER (PARTITION BY side, vin, collect_time ORDER BY receive_time DESC, msg_id DESC) = 1
),
steps AS (SELECT *, odometer - lag(odometer) OVER (PARTITION BY side, vin, stat_date ORDER BY collect_time) AS step
    FROM kept),
late_days AS (SELECT vin, stat_date, max(dt) AS last_arrival FROM reports WHERE dt > stat_date GROUP BY 1, 2)
SELECT vin, stat_date, count(*) FILTER (side = 'published') AS published_cnt,
    count(*) FILTER (side = 'restated') AS restated_cnt,
    coalesce(sum(step) FILTER (side = 'published' AND speed > 0), 0) / 10 AS published_km,
    coalesce(sum(step) FILTER (side = 'restated' AND speed > 0), 0) / 10 AS restated_km, last_arrival
FROM steps JOIN late_days USING (vin, stat_date) GROUP BY vin, stat_date, last_arrival
