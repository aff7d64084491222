-- The log lines that are one well-formed JSON object.
SELECT * FROM (
    SELECT log_id, topic, line, arrival_time::DATE AS dt, CASE WHEN json_valid(line) THEN line::JSON END AS doc
    FROM log_lines
)
WHERE json_type(doc) = 'OBJECT'
