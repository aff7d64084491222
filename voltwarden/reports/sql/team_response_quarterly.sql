-- uses: fact_workorders
SELECT coalesce(rescue_team_id, 'Unknown') AS rescue_team_id, date_trunc('quarter', create_date)::DATE AS quarter_start,
    count(*) AS workorder_cnt, avg(response_lag_sec / 60) AS avg_response_min,
    count(*) FILTER (response_lag_sec > 300) AS missed_cnt,
    100 * count(*) FILTER (response_lag_sec <= 300) / count(*) AS response_sla_rate, count(arrival) AS rescue_cnt,
    avg(arrival) AS avg_arrival_min, 100 * avg((arrival > 30)::INT) AS late_arrival_rate
FROM (SELECT *, (epoch(rescue_arrive_time) - epoch(create_time_wo)) / 60 AS arrival FROM fact_workorders)
WHERE create_date IS NOT NULL GROUP BY 1, 2
