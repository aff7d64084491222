SELECT pile_id, dt, pile_id AS pile_name, station_id, station_name,
    coalesce(MAP {'1001': '特来电', '1002': '国家电网'}[operator_id], '其他') AS operator_name,
    coalesce(MAP {1: 'DC', 2: 'AC'}[connector_type], 'Unknown') AS pile_type,
    power_rating, voltage_platform, region_code[:2] AS province, region_code[:4] AS city,
    printf('%.6f,%.6f', lon, lat) AS geo_location
FROM charge_piles JOIN charge_stations USING (station_id, dt)
