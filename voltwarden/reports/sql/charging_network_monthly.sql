-- uses: monitored_sessions
WITH operators AS (
    SELECT station_id, dt AS etl_date,
        coalesce(MAP {'1001': '特来电', '1002': '国家电网'}[operator_id], '其他') AS operator_name
    FROM charge_stations
)
SELECT grain, coalesce(entity_id, 'Unknown') AS entity_id,
    date_trunc('month', plug_in_date)::DATE AS month_start, count(*) AS session_cnt,
    count(*) FILTER (session_status = 'ABNORMAL') AS abnormal_cnt, 100 * abnormal_cnt / session_cnt AS abnormal_rate,
    100 * avg(succeeded::INT) AS success_rate, avg(charge_duration_min) FILTER (succeeded) AS avg_charge_duration_min,
    sum(charged_energy) AS total_charged_energy, max(peak_temp) AS max_temp
FROM (
    SELECT *, session_status IN ('COMPLETED', 'PAID') AS succeeded,
        unnest(['OPERATOR', 'PROVINCE', 'CITY']) AS grain, unnest([operator_name, province, city]) AS entity_id
    FROM monitored_sessions LEFT JOIN operators USING (station_id, etl_date)
)
WHERE plug_in_date IS NOT NULL GROUP BY 1, 2, 3
