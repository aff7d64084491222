-- Sessions with the totals of the samples linked to them.
-- uses: fact_charge_sessions, fact_charge_monitor
SELECT * FROM fact_charge_sessions
LEFT JOIN (
    SELECT session_id, count(*) AS all_samples, sum(is_over_temp) AS hot_samples,
        sum(is_over_current) AS strong_samples,
        max(charging_power) AS peak_power, max(max_cell_temp) AS peak_temp
    FROM fact_charge_monitor GROUP BY session_id
) USING (session_id)
