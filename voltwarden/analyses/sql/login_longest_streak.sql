-- uses: scan_system_events
WITH days AS (
    SELECT DISTINCT vin, event_time::DATE AS login_day FROM scan_system_events
    WHERE event_type = 'LOGIN' AND vin IS NOT NULL AND event_time IS NOT NULL
),
starts AS (
    SELECT vin, login_day AS start_date FROM days d
    WHERE NOT EXISTS (SELECT 1 FROM days e WHERE e.vin = d.vin AND d.login_day - e.login_day IN (1, 2))
),
streaks AS (
    SELECT d.vin, max(login_day) - start_date + 1 AS streak_days, start_date, max(login_day) AS end_date,
        count(*) AS login_days
    FROM days d ASOF JOIN starts s ON s.vin = d.vin AND start_date <= login_day GROUP BY d.vin, start_date
)
SELECT * FROM streaks QUALIFY row_number() OVER (PARTITION BY vin ORDER BY streak_days DESC, start_date) = 1
