-- uses: telemetry_samples
WITH speeds AS (
    SELECT vin, collect_time, round(speed::DECIMAL(30, 9), 1) AS speed FROM telemetry_samples WHERE speed IS NOT NULL
),
linked AS (
    SELECT *, lag(speed) OVER by_vin AS earlier_speed, lag(collect_time) OVER by_vin AS earlier_time,
        epoch_us(collect_time) - epoch_us(earlier_time) AS gap
    FROM speeds WINDOW by_vin AS (PARTITION BY vin ORDER BY collect_time)
),
chains AS (
    SELECT *, count(*) FILTER ((earlier_speed > 120 AND gap <= 30e6) IS NOT TRUE)
        OVER (PARTITION BY vin ORDER BY collect_time) AS chain_no
    FROM linked WHERE speed > 120
)
SELECT vin, if(speed < earlier_speed, 'HARD_BRAKE', 'HARD_ACCEL') AS event_type, earlier_time AS start_time,
    collect_time AS end_time, earlier_speed::DOUBLE AS start_speed, speed::DOUBLE AS end_speed,
    greatest(speed, earlier_speed)::DOUBLE AS max_speed, 2::BIGINT AS sample_cnt
FROM linked WHERE gap <= 30e6 AND abs(speed - earlier_speed) * 1000000 >= 2 * gap
UNION ALL
SELECT vin, 'SPEEDING', min(collect_time), max(collect_time), arg_min(speed, collect_time)::DOUBLE,
    arg_max(speed, collect_time)::DOUBLE, max(speed)::DOUBLE, count(*)
FROM chains GROUP BY vin, chain_no HAVING epoch_us(max(collect_time)) - epoch_us(min(collect_time)) >= 60e6
