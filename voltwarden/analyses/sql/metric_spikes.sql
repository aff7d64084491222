-- uses: vehicle_running_daily, fact_accidents, fact_alarms, fact_behavior
WITH running AS (SELECT coalesce(model_name, 'Unknown') AS model_name, stat_date, count(*) AS vehicles
    FROM vehicle_running_daily GROUP BY 1, 2),
trouble AS (
    SELECT coalesce(model_name, 'Unknown') AS model_name, stat_date, metric, count(*) AS events FROM (
        SELECT model_name, accident_date AS stat_date, 'ACCIDENT' AS metric FROM fact_accidents
        UNION ALL SELECT model_name, alarm_date, 'ALARM' FROM fact_alarms
        UNION ALL SELECT model_name, event_date, 'RISK_EVENT' FROM fact_behavior
    ) GROUP BY 1, 2, 3
),
rates AS (
    SELECT model_name, stat_date, metric, coalesce(events, 0) / vehicles AS metric_value
    FROM (SELECT *, unnest(['ACCIDENT', 'ALARM', 'RISK_EVENT']) AS metric FROM running)
    LEFT JOIN trouble USING (model_name, stat_date, metric)
)
SELECT r.*, count(b.metric_value) AS baseline_days, if(baseline_days >= 5, avg(b.metric_value), NULL) AS baseline_mean,
    baseline_mean + 3 * stddev_samp(b.metric_value) AS upper_limit,
    ((r.metric_value - upper_limit > 1e-9) IS TRUE)::INT AS is_spike
FROM rates r LEFT JOIN rates b ON b.model_name = r.model_name AND b.metric = r.metric
    AND r.stat_date - b.stat_date BETWEEN 1 AND 14
GROUP BY 1, 2, 3, 4
