-- uses: fact_accidents, fact_running
SELECT report_id, vin, collect_time, row_number() OVER (PARTITION BY report_id ORDER BY collect_time) AS seq,
    (epoch_us(collect_time) - epoch_us(accident_time)) / 1e6 AS offset_sec,
    speed, brake_pedal_status, accelerator_pedal, soc, r.lat, r.lon, is_valid_gps
FROM fact_accidents JOIN fact_running r USING (vin) WHERE offset_sec BETWEEN -300 AND 120
