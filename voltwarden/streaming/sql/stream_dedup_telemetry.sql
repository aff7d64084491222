SELECT DISTINCT msg_id, vin, collect_time, receive_time, speed, odometer, soc FROM telemetry
