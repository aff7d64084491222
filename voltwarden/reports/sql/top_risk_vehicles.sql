-- uses: penalised_events
SELECT *, (rank() OVER (PARTITION BY month_start, model_name ORDER BY penalty DESC))::INT AS risk_rank
FROM (
    SELECT date_trunc('month', event_date)::DATE AS month_start, coalesce(model_name, 'Unknown') AS model_name, vin,
        count(*) AS event_cnt, sum(points) AS penalty
    FROM penalised_events GROUP BY 1, 2, 3
)
QUALIFY penalty > 0 AND risk_rank <= 10
