-- uses: dim_vehicle_daily, dim_user_daily, dim_battery_pack, dim_charging_pile, dim_fault_code, dim_region
-- uses: fact_running, fact_behavior, fact_battery_cells, fact_battery_extremes, fact_charge_monitor
-- uses: fact_charge_sessions, fact_alarms, fact_workorders, fact_complaints, fact_accidents
-- uses: vehicle_running_daily, vehicle_behavior_daily, vehicle_running_30d, battery_health_daily
-- uses: vehicle_charging_daily, region_running_daily, battery_abnormal_daily, station_operation_daily
-- uses: vehicle_alarm_daily, alarm_response_daily, complaint_daily, daily_report_figures
SELECT 'dim_vehicle_daily' AS table_name, 'DIM' AS layer, count(*) AS row_cnt FROM dim_vehicle_daily
UNION ALL SELECT 'dim_user_daily', 'DIM', count(*) FROM dim_user_daily
UNION ALL SELECT 'dim_battery_pack', 'DIM', count(*) FROM dim_battery_pack
UNION ALL SELECT 'dim_charging_pile', 'DIM', count(*) FROM dim_charging_pile
UNION ALL SELECT 'dim_fault_code', 'DIM', count(*) FROM dim_fault_code
UNION ALL SELECT 'dim_region', 'DIM', count(*) FROM dim_region
UNION ALL SELECT 'fact_running', 'DWD', count(*) FROM fact_running
UNION ALL SELECT 'fact_behavior', 'DWD', count(*) FROM fact_behavior
UNION ALL SELECT 'fact_battery_cells', 'DWD', count(*) FROM fact_battery_cells
UNION ALL SELECT 'fact_battery_extremes', 'DWD', count(*) FROM fact_battery_extremes
UNION ALL SELECT 'fact_charge_monitor', 'DWD', count(*) FROM fact_charge_monitor
UNION ALL SELECT 'fact_charge_sessions', 'DWD', count(*) FROM fact_charge_sessions
UNION ALL SELECT 'fact_alarms', 'DWD', count(*) FROM fact_alarms
UNION ALL SELECT 'fact_workorders', 'DWD', count(*) FROM fact_workorders
UNION ALL SELECT 'fact_complaints', 'DWD', count(*) FROM fact_complaints
UNION ALL SELECT 'fact_accidents', 'DWD', count(*) FROM fact_accidents
UNION ALL SELECT 'vehicle_running_daily', 'DWS', count(*) FROM vehicle_running_daily
UNION ALL SELECT 'vehicle_behavior_daily', 'DWS', count(*) FROM vehicle_behavior_daily
UNION ALL SELECT 'vehicle_running_30d', 'DWS', count(*) FROM vehicle_running_30d
UNION ALL SELECT 'battery_health_daily', 'DWS', count(*) FROM battery_health_daily
UNION ALL SELECT 'vehicle_charging_daily', 'DWS', count(*) FROM vehicle_charging_daily
UNION ALL SELECT 'region_running_daily', 'DWS', count(*) FROM region_running_daily
UNION ALL SELECT 'battery_abnormal_daily', 'DWS', count(*) FROM battery_abnormal_daily
UNION ALL SELECT 'station_operation_daily', 'DWS', count(*) FROM station_operation_daily
UNION ALL SELECT 'vehicle_alarm_daily', 'DWS', count(*) FROM vehicle_alarm_daily
UNION ALL SELECT 'alarm_response_daily', 'DWS', count(*) FROM alarm_response_daily
UNION ALL SELECT 'complaint_daily', 'DWS', count(*) FROM complaint_daily
UNION ALL SELECT 'safety_daily_report', 'ADS', count(*) FROM daily_report_figures
