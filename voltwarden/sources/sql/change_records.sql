-- The changes whose payload is a JSON object, with the id of the row that they change.
SELECT *, CASE source_table
    WHEN 'alarm_handling' THEN doc->>'workorder_id' WHEN 'safety_complaint' THEN doc->>'complaint_id'
    WHEN 'accident_report' THEN doc->>'report_id' WHEN 'maintenance_order' THEN doc->>'order_id' END AS record_id
FROM (SELECT *, CASE WHEN json_valid(payload) THEN payload::JSON END AS doc FROM change_log)
WHERE json_type(doc) = 'OBJECT'
