-- uses: change_records
WITH fields AS (
    SELECT log_id, source_table, dt, count(*) OVER (PARTITION BY source_table) AS payloads,
        unnest(json_keys(doc)) AS field_name, unnest(json_type(doc, '$.*')) AS written_as,
        generate_subscripts(json_keys(doc), 1) AS place
    FROM change_records
),
last_values AS (SELECT * FROM fields QUALIFY place = max(place) OVER (PARTITION BY log_id, field_name))
SELECT source_table, field_name,
    CASE WHEN written_as = 'VARCHAR' THEN 'string' WHEN written_as IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(written_as) END AS json_type,
    count(*) AS record_cnt, 100 * count(*) / max(payloads) AS share, min(dt) AS first_dt, max(dt) AS last_dt
FROM last_values GROUP BY 1, 2, 3
