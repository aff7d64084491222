-- Each vehicle's attributes on each snapshot day.
WITH owners AS (
    SELECT vin, dt, owner_rel.user_id FROM vehicle_links
    WHERE kind = 'OWNER' AND owner_rel.relation_type = 1 AND owner_rel.is_valid = 1
    QUALIFY row_number() OVER (PARTITION BY vin, dt ORDER BY owner_rel.bind_time DESC NULLS LAST, link_id DESC) = 1
),
cards AS (
    SELECT vin, dt, link_id, sim_card.sim_operator FROM vehicle_links WHERE kind = 'SIM'
    QUALIFY row_number() OVER (PARTITION BY vin, dt ORDER BY sim_card.active_date DESC NULLS LAST, link_id DESC) = 1
),
models AS (SELECT code AS model_id, dt, unnest(vehicle_model) FROM code_books WHERE kind = 'MODEL')
SELECT vin, plate_no, production_date, sales_date, color, region_code AS region_name, model_name, series_name,
    'Passenger Car' AS vehicle_type, motor_type AS power_type, battery_type, nedc_range, user_id AS owner_id,
    (owners.vin IS NOT NULL)::INT AS is_valid_owner, link_id AS iccid, sim_operator, dt
FROM vehicle_master
LEFT JOIN models USING (model_id, dt) LEFT JOIN owners USING (vin, dt) LEFT JOIN cards USING (vin, dt)
