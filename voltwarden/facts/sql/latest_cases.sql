-- The last insert or update of each row in the change feed.
-- uses: change_records
SELECT *, epoch_ms(ts)::TIMESTAMPTZ AS update_time FROM change_records
WHERE record_id IS NOT NULL AND change_type IN ('insert', 'update')
QUALIFY row_number() OVER (PARTITION BY source_table, record_id ORDER BY ts DESC, log_id DESC) = 1
