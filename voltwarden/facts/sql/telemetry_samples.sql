-- The report that was received last for each vehicle and instant.
SELECT *, collect_time::DATE AS collect_date FROM telemetry
WHERE vin IS NOT NULL AND collect_time IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY vin, collect_time ORDER BY receive_time DESC, msg_id DESC) = 1
