-- uses: fact_complaints, dim_vehicle_daily
WITH sized AS (
    SELECT *, (SELECT count(*) FROM dim_vehicle_daily WHERE submit_date BETWEEN start_date AND end_date) AS fleet_size
    FROM fact_complaints WHERE submit_date IS NOT NULL
)
SELECT submit_date AS stat_date, count(*) AS complaint_new_cnt,
    count(*) FILTER (complaint_type IN ('BRAKE_FAIL', 'FIRE')) AS complaint_safety_cnt,
    count(*) FILTER (is_quality_issue = 1) AS complaint_quality_confirm_cnt,
    count(*) FILTER (is_escalated = 1) AS complaint_escalation_cnt,
    avg(response_lag_hour) AS complaint_avg_response_hour, avg(user_satisfaction) AS complaint_satisfaction_score,
    fleet_size, 1000 * count(*) / nullif(fleet_size, 0) AS complaints_per_1000_vehicles
FROM sized GROUP BY submit_date, fleet_size
