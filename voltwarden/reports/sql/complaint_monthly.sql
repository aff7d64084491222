-- uses: fact_complaints, dim_vehicle_daily
SELECT date_trunc('month', submit_date)::DATE AS month_start, grain, coalesce(member, 'Unknown') AS member,
    count(*) AS new_cnt, count(*) FILTER (close_time IS NULL) AS open_cnt,
    count(*) FILTER (close_time <= submit_time + INTERVAL 48 HOUR) AS timely_cnt,
    100 * timely_cnt / new_cnt AS timely_rate,
    avg(handle_duration_day) AS avg_handle_duration_day
FROM (
    SELECT c.*, unnest(['ALL', 'MODEL', 'PROVINCE', 'TYPE']) AS grain,
        unnest(['ALL', model_name, province, complaint_type]) AS member
    FROM fact_complaints c LEFT JOIN dim_vehicle_daily USING (vehicle_sk) WHERE submit_date IS NOT NULL
)
GROUP BY 1, 2, 3
