WITH packs AS (SELECT link_id AS pack_code, dt, vin, unnest(battery_pack) FROM vehicle_links WHERE kind = 'PACK'),
suppliers AS (SELECT code AS supplier_id, dt, supplier_info.supplier_name FROM code_books WHERE kind = 'SUPPLIER')
SELECT pack_code, dt, vin, coalesce(supplier_name, 'Unknown') AS supplier_name, cell_model, cell_count,
    if(contains(cell_model, 'LFP'), 'LFP', if(contains(cell_model, 'NCM'), 'NCM', 'Other')) AS chemistry_system,
    NULL::DOUBLE AS pack_capacity, rated_voltage, production_batch,
    if(regexp_matches(production_batch, '^[0-9]{8}'),
        concat_ws('-', production_batch[1:4], production_batch[5:6], production_batch[7:8]),
        production_batch[:8]) AS production_date
FROM packs LEFT JOIN suppliers USING (supplier_id, dt)
