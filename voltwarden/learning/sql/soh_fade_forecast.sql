-- uses: telemetry_samples
WITH points AS (
    SELECT vin, collect_date, avg(soh) / 10 AS soh, collect_date - max(collect_date) OVER (PARTITION BY vin) AS age
    FROM telemetry_samples WHERE soh IS NOT NULL GROUP BY vin, collect_date
)
SELECT vin, count(*) AS day_cnt, max(collect_date) AS last_date, regr_intercept(soh, age) AS soh_now,
    soh_now + 90 * regr_slope(soh, age) AS soh_in_90_days
FROM points GROUP BY vin HAVING day_cnt >= 5
