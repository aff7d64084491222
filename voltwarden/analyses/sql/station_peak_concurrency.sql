-- uses: fact_charge_sessions
WITH edges AS (
    SELECT station_id, unnest([plug_in_time, pull_out_time]) AS instant, unnest([1, -1]) AS change
    FROM fact_charge_sessions
    WHERE station_id IS NOT NULL AND plug_in_time IS NOT NULL AND (pull_out_time > plug_in_time) IS NOT FALSE
),
changes AS (SELECT station_id, instant, sum(change) AS net FROM edges WHERE instant IS NOT NULL
    GROUP BY 1, 2 HAVING net <> 0),
stretches AS (
    SELECT station_id, instant AS peak_start, lead(instant) OVER in_order AS peak_end,
        (sum(net) OVER in_order)::BIGINT AS peak_cnt
    FROM changes WINDOW in_order AS (PARTITION BY station_id ORDER BY instant)
)
SELECT *, (epoch_us(peak_end) - epoch_us(peak_start)) / 60e6 AS duration_min
FROM stretches QUALIFY peak_cnt = max(peak_cnt) OVER (PARTITION BY station_id)
