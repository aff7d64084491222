-- uses: telemetry_samples
WITH months AS (
    SELECT vin, date_trunc('month', collect_date)::DATE AS month_start, count(*) AS sample_cnt, avg(soh) / 10 AS avg_soh
    FROM telemetry_samples WHERE soh IS NOT NULL AND len(cell_volt_list) > 0 GROUP BY 1, 2
)
SELECT m.*, last_month.avg_soh AS prev_month_soh, last_year.avg_soh AS prev_year_soh,
    m.avg_soh / nullif(prev_month_soh, 0) - 1 AS mom_rate, m.avg_soh / nullif(prev_year_soh, 0) - 1 AS yoy_rate
FROM months m
LEFT JOIN months last_month ON last_month.vin = m.vin AND last_month.month_start = m.month_start - INTERVAL 1 MONTH
LEFT JOIN months last_year ON last_year.vin = m.vin AND last_year.month_start = m.month_start - INTERVAL 12 MONTH
