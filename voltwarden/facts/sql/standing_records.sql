-- The last change of each row in the change feed, unless it is a delete.
-- uses: change_records
SELECT * FROM change_records WHERE record_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY source_table, record_id ORDER BY ts DESC, log_id DESC) = 1
    AND change_type <> 'delete'
