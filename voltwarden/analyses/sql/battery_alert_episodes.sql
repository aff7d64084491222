-- uses: fact_alarms
WITH moments AS (
    SELECT DISTINCT vin, fault_hex_code, alarm_time, fault_level, max_temp, soc FROM fact_alarms
    WHERE fault_category = 'BATTERY'
),
gaps AS (
    SELECT *, epoch_us(alarm_time) - epoch_us(lag(alarm_time)
        OVER (PARTITION BY vin, fault_hex_code ORDER BY alarm_time)) AS gap
    FROM moments
)
SELECT vin, fault_hex_code, min(alarm_time) AS start_time, max(alarm_time) AS end_time,
    (epoch_us(end_time) - epoch_us(start_time)) / 1e6 AS duration_sec, count(*) AS alarm_cnt,
    max(fault_level) AS max_level, max(max_temp) AS max_temp, min(soc) AS min_soc
FROM (SELECT *, count(*) FILTER (gap > 60e6) OVER (PARTITION BY vin, fault_hex_code ORDER BY alarm_time) AS episode
    FROM gaps)
GROUP BY vin, fault_hex_code, episode
