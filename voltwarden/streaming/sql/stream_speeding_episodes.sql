WITH fast AS (
    SELECT vin, collect_time, max(speed) AS speed,
        epoch_us(collect_time) - epoch_us(lag(collect_time) OVER (PARTITION BY vin ORDER BY collect_time)) AS gap
    FROM telemetry WHERE vin IS NOT NULL AND collect_time IS NOT NULL AND speed > 120 GROUP BY vin, collect_time
)
SELECT vin, min(collect_time) AS start_time, max(collect_time) AS end_time, count(*) AS sample_cnt,
    max(speed) AS max_speed
FROM (SELECT *, count(*) FILTER (gap > 60e6) OVER (PARTITION BY vin ORDER BY collect_time) AS episode FROM fast)
GROUP BY vin, episode HAVING epoch_us(end_time) - epoch_us(start_time) >= 60e6
