-- uses: flatten_telemetry, log_records, logged_chargers
WITH samples AS (
    SELECT f.*, list_max(cell_temps) AS cell_temp, coalesce(charger_id, 'Unknown') AS charger_id
    FROM flatten_telemetry f JOIN log_records USING (log_id) JOIN log_lines USING (log_id)
    LEFT JOIN logged_chargers USING (log_id)
    WHERE vin IS NOT NULL AND collect_time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY vin, collect_time
        ORDER BY coalesce(try_cast(doc->>'$.common.receive_time' AS BIGINT) * 1000, epoch_us(arrival_time)) DESC,
            log_id DESC) = 1
)
SELECT vin, charger_id, collect_time::DATE AS stat_date, count(*) AS sample_cnt, max(chg_temp) AS max_connector_temp,
    avg(chg_temp) AS avg_connector_temp, first(collect_time ORDER BY chg_temp DESC, collect_time) AS peak_time,
    max(cell_temp) AS max_cell_temp, count(*) FILTER (chg_temp > 50) AS connector_over_temp_cnt,
    count(*) FILTER (cell_temp > 50) AS cell_over_temp_cnt,
    count(*) FILTER (chg_temp > 50 OR cell_temp > 50) AS over_temp_cnt
FROM samples WHERE charge_status IN (1, 2) AND chg_temp IS NOT NULL GROUP BY 1, 2, 3
