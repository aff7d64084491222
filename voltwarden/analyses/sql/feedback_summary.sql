-- uses: scan_app_feedback
SELECT submit_time::DATE AS stat_date, coalesce(feedback_type, 'Unknown') AS feedback_type,
    coalesce(city, 'Unknown') AS city,
    count(*) AS feedback_cnt, count(DISTINCT user_id) AS user_cnt, count(DISTINCT vin) AS vehicle_cnt,
    coalesce(sum(len(media_urls)), 0)::BIGINT AS media_cnt, count(*) FILTER (len(media_urls) > 0) AS with_media_cnt
FROM scan_app_feedback
WHERE submit_time IS NOT NULL AND log_id IN (SELECT min(log_id) FROM log_lines GROUP BY topic, line)
GROUP BY 1, 2, 3
