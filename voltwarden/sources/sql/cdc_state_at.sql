-- uses: change_records
SELECT as_of, source_table, record_id, change_type, ts, payload
FROM (SELECT *, unnest(['2024-03-01 00:00:00+00', '2024-03-15 00:00:00+00',
    '2024-04-01 00:00:00+00'])::TIMESTAMPTZ AS as_of
    FROM change_records)
WHERE record_id IS NOT NULL AND ts <= epoch_ms(as_of)
QUALIFY row_number() OVER (PARTITION BY as_of, source_table, record_id ORDER BY ts DESC, log_id DESC) = 1
    AND change_type <> 'delete'
