WITH readings AS (
    SELECT DISTINCT msg_id, vin, collect_time, receive_time, max_temp_value::DOUBLE - 40 AS max_temp,
        (max_temp_value - min_temp_value)::DOUBLE AS temp_diff, (max_temp > 60 OR temp_diff > 15) IS TRUE AS risky
    FROM telemetry WHERE vin IS NOT NULL AND max_temp_value IS NOT NULL
)
SELECT * EXCLUDE (risky), if(max_temp > 60, 'OVER_TEMP', 'TEMP_SPREAD') AS reason FROM readings
QUALIFY risky AND NOT lag(risky, 1, false) OVER (PARTITION BY vin ORDER BY receive_time, msg_id)
