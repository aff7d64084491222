-- uses: fact_workorders
WITH orders AS (SELECT *, close_time::DATE AS close_date FROM fact_workorders WHERE create_date IS NOT NULL),
days AS (
    SELECT stat_date, (SELECT count(*) FROM orders WHERE close_date = stat_date) AS closed,
        (SELECT count(*) FROM orders
            WHERE create_date <= stat_date AND (close_date <= stat_date) IS NOT TRUE) AS pending
    FROM (SELECT DISTINCT unnest([create_date, close_date]) AS stat_date FROM orders) WHERE stat_date IS NOT NULL
)
SELECT stat_date, closed + pending AS total_workorder_cnt, count(workorder_id) AS new_workorder_cnt,
    closed AS closed_workorder_cnt, pending AS pending_workorder_cnt,
    count(*) FILTER (priority = 'HIGH') AS high_priority_cnt,
    avg(response_lag_sec) AS avg_response_lag_sec, median(response_lag_sec::DOUBLE) AS median_response_lag_sec,
    count(*) FILTER (response_lag_sec <= 300) AS response_sla_compliance_cnt,
    100 * response_sla_compliance_cnt / nullif(new_workorder_cnt, 0) AS response_sla_rate,
    avg(handle_duration_hour) AS avg_handle_duration_hour,
    count(*) FILTER (handle_duration_hour < 24) AS handle_sla_compliance_cnt,
    100 * handle_sla_compliance_cnt / nullif(new_workorder_cnt, 0) AS handle_sla_rate,
    count(*) FILTER (handle_duration_hour >= 24) AS timeout_cnt, count(*) FILTER (is_resolved = 1) AS resolved_cnt,
    100 * resolved_cnt / nullif(new_workorder_cnt, 0) AS resolve_rate,
    count(*) FILTER (handle_result = 'FALSE_ALARM') AS false_alarm_cnt,
    100 * false_alarm_cnt / nullif(new_workorder_cnt, 0) AS false_alarm_rate,
    count(*) FILTER (handle_result = 'REMOTE') AS remote_guide_cnt,
    count(*) FILTER (handle_result = 'ONSITE') AS onsite_rescue_cnt,
    avg(feedback_score) AS avg_feedback_score, count(*) FILTER (feedback_score >= 4) AS high_score_cnt,
    100 * avg((feedback_score >= 4)::INT) AS satisfaction_rate
FROM days LEFT JOIN orders ON create_date = stat_date GROUP BY stat_date, closed, pending
