-- uses: gridded_events
WITH RECURSIVE dense AS (
    SELECT cell_y, cell_x, count(*) AS event_cnt, row_number() OVER (ORDER BY cell_y, cell_x) AS id
    FROM gridded_events WHERE event_kind = 'RISK' GROUP BY 1, 2 HAVING count(*) >= 3
),
touching AS (
    SELECT a.id, b.id AS neighbour
    FROM (SELECT *, cell_y + unnest([-1, 0, 1]) AS next_y FROM dense) a JOIN dense b ON b.cell_y = next_y
        AND abs(b.cell_x - a.cell_x) <= 1
),
reached AS (
    SELECT id AS origin, id FROM touching GROUP BY id HAVING id = min(neighbour)
    UNION
    SELECT origin, neighbour FROM reached JOIN touching USING (id) WHERE neighbour > origin
)
SELECT d.cell_y, d.cell_x, d.event_cnt, head.cell_y AS hotspot_y, head.cell_x AS hotspot_x,
    count(*) OVER (PARTITION BY head.id) AS hotspot_cell_cnt,
    (sum(d.event_cnt) OVER (PARTITION BY head.id))::BIGINT AS hotspot_event_cnt
FROM dense d JOIN (SELECT id, min(origin) AS origin FROM reached GROUP BY id) r ON r.id = d.id JOIN dense head
    ON head.id = r.origin
