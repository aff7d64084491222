-- uses: gridded_events
SELECT event_kind, cell_y, cell_x, count(*) AS event_cnt, count(DISTINCT vin) AS vehicle_cnt FROM gridded_events
GROUP BY 1, 2, 3
