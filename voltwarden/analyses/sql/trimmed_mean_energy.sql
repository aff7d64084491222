-- uses: fact_charge_sessions
SELECT station_id, count(*) AS session_cnt, min(charged_energy) AS min_energy, max(charged_energy) AS max_energy,
    list_avg(list(charged_energy ORDER BY charged_energy)[2:-2]) AS trimmed_mean
FROM fact_charge_sessions WHERE station_id IS NOT NULL AND charged_energy IS NOT NULL
GROUP BY station_id HAVING session_cnt >= 3
