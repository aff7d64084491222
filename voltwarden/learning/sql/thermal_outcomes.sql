-- The thermal early warning without its learned probability.
WITH readings AS (
    SELECT vin, dt, collect_time::DATE AS collected, (SELECT max(dt) - 14 FROM telemetry) AS cut_off,
        (max_temp_value - 40 > 60 OR max_temp_value - min_temp_value > 15) IS TRUE AS risky
    FROM telemetry WHERE vin IS NOT NULL AND collect_time IS NOT NULL AND max_temp_value IS NOT NULL
)
SELECT vin,
    count(DISTINCT collected) FILTER (dt <= cut_off AND risky)
        / count(DISTINCT collected) FILTER (dt <= cut_off) AS past_risk_share,
    max(risky::INT) FILTER (collected > cut_off) AS label
FROM readings GROUP BY vin HAVING bool_or(dt <= cut_off)
