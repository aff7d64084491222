-- The pile that each logged vehicle report was plugged into.
-- uses: flatten_telemetry
SELECT t.log_id, pile_id AS charger_id, station_id
FROM flatten_telemetry t
JOIN charge_events e ON e.vin = t.vin AND event_time <= collect_time AND event_type IN ('PLUG_IN', 'PULL_OUT')
QUALIFY row_number() OVER (PARTITION BY t.log_id ORDER BY event_time DESC, event_type DESC, e.log_id DESC) = 1
    AND event_type = 'PLUG_IN'
