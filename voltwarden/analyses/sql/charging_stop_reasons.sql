-- uses: fact_charge_sessions, dim_charging_pile
WITH reasons AS (
    SELECT coalesce(operator_name, 'Unknown') AS operator_name, coalesce(pile_type, 'Unknown') AS pile_type,
        coalesce(stop_reason, 'Unknown') AS stop_reason, count(*) AS session_cnt,
        count(*) FILTER (session_status = 'ABNORMAL') AS abnormal_cnt,
        avg(charge_duration_min) AS avg_charge_duration_min, avg(end_soc) AS avg_end_soc
    FROM fact_charge_sessions s LEFT JOIN dim_charging_pile p ON p.pile_id = s.pile_id AND dt = etl_date
    WHERE session_status <> 'CHARGING' GROUP BY 1, 2, 3
)
SELECT *, 100 * session_cnt / sum(session_cnt) OVER (PARTITION BY operator_name, pile_type) AS session_share
FROM reasons
