-- uses: monitored_sessions
SELECT grain, entity_id, date_trunc('month', plug_in_date)::DATE AS month_start, count(*) AS session_cnt,
    count(*) FILTER (session_status = 'ABNORMAL') AS abnormal_cnt, 100 * abnormal_cnt / session_cnt AS abnormal_rate,
    100 * avg(succeeded::INT) AS success_rate, avg(charge_duration_min) FILTER (succeeded) AS avg_charge_duration_min,
    sum(charged_energy) AS total_charged_energy, max(peak_temp) AS max_temp
FROM (
    SELECT *, session_status IN ('COMPLETED', 'PAID') AS succeeded,
        unnest(['VEHICLE', 'STATION']) AS grain, unnest([vin, station_id]) AS entity_id
    FROM monitored_sessions
)
WHERE entity_id IS NOT NULL AND plug_in_date IS NOT NULL GROUP BY 1, 2, 3
