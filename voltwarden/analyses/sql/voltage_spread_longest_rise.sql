-- uses: telemetry_samples
WITH closes AS (
    SELECT vin, collect_date, arg_max(max_voltage_value - min_voltage_value, collect_time)::BIGINT AS spread
    FROM telemetry_samples GROUP BY 1, 2 HAVING spread IS NOT NULL
),
rises AS (SELECT * FROM closes QUALIFY spread > lag(spread) OVER (PARTITION BY vin ORDER BY collect_date)),
runs AS (
    SELECT vin, count(*) AS rise_days, min(collect_date) AS start_date, max(collect_date) AS end_date,
        arg_max(spread, collect_date) AS end_spread_mv
    FROM (SELECT *, collect_date - (row_number() OVER (PARTITION BY vin ORDER BY collect_date))::INT AS run FROM rises)
    GROUP BY vin, run
)
SELECT * FROM runs QUALIFY row_number() OVER (PARTITION BY vin ORDER BY rise_days DESC, start_date) = 1
