-- uses: fact_complaints
WITH complaints AS (SELECT *, close_time::DATE AS close_date FROM fact_complaints WHERE submit_date IS NOT NULL),
days AS (
    SELECT stat_date, (SELECT count(*) FROM complaints WHERE close_date = stat_date) AS closed,
        (SELECT count(*) FROM complaints
            WHERE submit_date <= stat_date AND (close_date <= stat_date) IS NOT TRUE) AS pending
    FROM (SELECT DISTINCT unnest([submit_date, close_date]) AS stat_date FROM complaints) WHERE stat_date IS NOT NULL
)
SELECT stat_date, closed + pending AS total_complaint_cnt, count(complaint_id) AS new_complaint_cnt,
    closed AS closed_complaint_cnt, pending AS pending_complaint_cnt,
    count(*) FILTER (complaint_type = 'BRAKE_FAIL') AS brake_fail_cnt,
    count(*) FILTER (complaint_type = 'FIRE') AS fire_cnt,
    count(*) FILTER (complaint_type = 'NOISE') AS noise_cnt,
    count(*) FILTER (complaint_type = 'BATTERY_DECAY') AS battery_decay_cnt,
    new_complaint_cnt - brake_fail_cnt - fire_cnt - noise_cnt - battery_decay_cnt AS other_cnt,
    count(*) FILTER (severity_level = 'HIGH') AS high_severity_cnt,
    count(*) FILTER (severity_level = 'MEDIUM') AS medium_severity_cnt,
    count(*) FILTER (severity_level = 'LOW') AS low_severity_cnt,
    count(*) FILTER (is_quality_issue = 1) AS quality_issue_confirm_cnt,
    100 * quality_issue_confirm_cnt / nullif(new_complaint_cnt, 0) AS quality_issue_rate,
    avg(response_lag_hour) AS avg_response_lag_hour,
    count(*) FILTER (response_lag_hour <= 2) AS response_sla_compliance_cnt,
    100 * response_sla_compliance_cnt / nullif(new_complaint_cnt, 0) AS response_sla_rate,
    avg(handle_duration_day) AS avg_handle_duration_day,
    count(*) FILTER (handle_duration_day < 7) AS handle_sla_compliance_cnt,
    100 * handle_sla_compliance_cnt / nullif(new_complaint_cnt, 0) AS handle_sla_rate,
    avg(user_satisfaction) AS avg_satisfaction_score, count(*) FILTER (user_satisfaction >= 4) AS high_satisfaction_cnt,
    100 * avg((user_satisfaction >= 4)::INT) AS satisfaction_rate, count(*) FILTER (is_escalated = 1) AS escalated_cnt,
    100 * escalated_cnt / nullif(new_complaint_cnt, 0) AS escalation_rate,
    count(*) FILTER (compensation_amount > 0) AS compensation_cnt,
    sum(greatest(compensation_amount, 0)) AS total_compensation_amount
FROM days LEFT JOIN complaints ON submit_date = stat_date GROUP BY stat_date, closed, pending
