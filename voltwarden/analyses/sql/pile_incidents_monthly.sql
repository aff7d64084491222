-- uses: dim_charging_pile
WITH events AS (
    SELECT DISTINCT pile_id, vin, event_time, event_type,
        coalesce(event_type, '') NOT IN ('PLUG_IN', 'PULL_OUT') AS is_incident
    FROM charge_events WHERE event_time IS NOT NULL
),
months AS (
    SELECT coalesce(pile_id, 'Unknown') AS pile_id, date_trunc('month', event_time)::DATE AS month_start,
        count(*) FILTER (event_type = 'PLUG_IN') AS plug_in_cnt, count(*) FILTER (is_incident) AS incident_cnt,
        count(DISTINCT vin) FILTER (is_incident) AS incident_vehicle_cnt,
        count(*) FILTER (event_type = 'OVER_TEMP') AS over_temp_cnt,
        count(*) FILTER (event_type = 'OVER_CURRENT') AS over_current_cnt,
        count(*) FILTER (event_type = 'DISCONNECT') AS disconnect_cnt,
        count(*) FILTER (event_type = 'POOR_CONTACT') AS poor_contact_cnt,
        count(*) FILTER (event_type = 'ABNORMAL_STOP') AS abnormal_stop_cnt,
        incident_cnt - over_temp_cnt - over_current_cnt - disconnect_cnt - poor_contact_cnt - abnormal_stop_cnt
            AS other_cnt,
        100 * incident_cnt / nullif(plug_in_cnt, 0) AS incidents_per_100_plug_ins
    FROM events GROUP BY 1, 2
)
SELECT m.pile_id, month_start, station_id, operator_name, pile_type, m.* EXCLUDE (pile_id, month_start)
FROM months m LEFT JOIN dim_charging_pile p ON p.pile_id = m.pile_id AND dt <= last_day(month_start)
QUALIFY row_number() OVER (PARTITION BY m.pile_id, month_start ORDER BY dt DESC) = 1
