-- uses: log_records
SELECT log_id, topic, arrival_time::DATE AS dt,
    CASE WHEN regexp_full_match(coalesce(line, ''), '[ \t]*') THEN 'BLANK'
        WHEN json_valid(line) THEN 'NOT_OBJECT' ELSE 'MALFORMED' END AS reason,
    line
FROM log_lines ANTI JOIN log_records USING (log_id)
