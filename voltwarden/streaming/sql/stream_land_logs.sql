SELECT log_id, topic, arrival_time::DATE AS dt, strftime(arrival_time, '%H') AS hr, line FROM log_lines
