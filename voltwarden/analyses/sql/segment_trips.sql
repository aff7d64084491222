-- uses: telemetry_samples
WITH linked AS (
    SELECT *, odometer - lag(odometer) OVER by_vin AS step,
        (lag(vehicle_status) OVER by_vin = 1
            AND epoch_us(collect_time) - epoch_us(lag(collect_time) OVER by_vin) <= 1800e6) IS TRUE AS carries_on
    FROM telemetry_samples WHERE length(vin) = 17 WINDOW by_vin AS (PARTITION BY vin ORDER BY collect_time)
),
numbered AS (
    SELECT *, count(*) FILTER (NOT carries_on) OVER (PARTITION BY vin ORDER BY collect_time) AS trip_no
    FROM linked WHERE vehicle_status = 1
)
SELECT vin, trip_no, min(collect_time) AS start_time, max(collect_time) AS end_time, count(*) AS sample_cnt,
    coalesce(sum(step) FILTER (carries_on AND speed > 0), 0) / 10 AS distance_km, max(speed) AS max_speed,
    sum(abs(total_current - 10000)::BIGINT * total_voltage) / 12000000 AS energy_kwh
FROM numbered GROUP BY vin, trip_no
