-- The texts that topics are assigned to.
-- uses: scan_app_feedback, fact_complaints
SELECT 'APP' AS source, log_id::VARCHAR AS text_id, feedback_type AS category, vin FROM scan_app_feedback
WHERE log_id IN (SELECT min(log_id) FROM log_lines GROUP BY topic, line)
UNION ALL SELECT 'COMPLAINT', complaint_id, complaint_type, vin FROM fact_complaints
