-- Risk events, alarms and accidents with a usable position, by grid cell.
-- uses: fact_behavior, fact_alarms, fact_accidents
SELECT event_kind, floor(lat::DECIMAL(18, 12) * 100)::INT AS cell_y, floor(lon::DECIMAL(18, 12) * 100)::INT AS cell_x,
    vin
FROM (
    SELECT 'RISK' AS event_kind, vin, lat, lon FROM fact_behavior
    UNION ALL SELECT 'ALARM', vin, lat, lon FROM fact_alarms
    UNION ALL SELECT 'ACCIDENT', vin, lat, lon FROM fact_accidents
)
WHERE lat <> 0 AND lon <> 0 AND abs(lat) <= 90 AND abs(lon) <= 180
