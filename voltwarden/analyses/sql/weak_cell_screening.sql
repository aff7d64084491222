-- uses: telemetry_samples
SELECT vin, cell_no::INT AS cell_no, count(sag) AS reading_cnt, count(*) FILTER (sag > 100) AS weak_cnt,
    100 * weak_cnt / reading_cnt AS weak_share, max(sag)::BIGINT AS max_drop_mv,
    min(collect_time) FILTER (sag > 100) AS first_weak_time, max(collect_time) FILTER (sag > 100) AS last_weak_time
FROM (
    SELECT vin, collect_time, generate_subscripts(cell_volt_list, 1) AS cell_no, highest - unnest(cell_volt_list) AS sag
    FROM (SELECT *, list_max(cell_volt_list) AS highest FROM telemetry_samples)
)
GROUP BY vin, cell_no HAVING weak_cnt > 0
