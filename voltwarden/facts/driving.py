"""Driving fact tables: vehicle running state and risky driving events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, col, get, when

from voltwarden.facts.samples import (
    SAMPLE_KEY,
    SAMPLE_LINEAGE_SCHEMA,
    SAMPLE_VERSION_COLUMNS,
    build_samples,
    filter_valid_vin_length,
)
from voltwarden.functions import units
from voltwarden.functions.aggregates import ratio
from voltwarden.functions.columns import to_flag, hash_key, alias_columns, all_not_null
from voltwarden.functions.geo import has_gps_drift, is_invalid_gps_fix
from voltwarden.functions.risk_types import get_risk_label
from voltwarden.functions.times import utc_day, utc_hour, format_utc_timestamp
from voltwarden.operators.versions import latest
from voltwarden.sources.warehouse import TableSpec

RUNNING = TableSpec(
    "fact_running",
    "The decoded running state of a vehicle at each report.",
    """vin string, vehicle_sk string, model_name string, battery_type string, province_code string, city_code string,
    collect_time timestamp, collect_date date, collect_hour int, vehicle_status int, charge_status int, run_mode int,
    speed double, odometer double, total_voltage double, total_current double, soc double, dc_status int,
    gear_position int, insulation_res int, accelerator_pedal double, brake_pedal_status int, main_motor_speed int,
    main_motor_torque double, main_motor_temp double, main_controller_temp double, lat double, lon double,
    gps_status int, is_valid_gps int, data_quality_flag string, etl_date date""",
    internal=f"""motors array<struct<motor_seq: int, motor_status: tinyint, controller_temp: double,
        motor_speed: int, motor_torque: double, motor_temp: double, input_voltage: double, dc_bus_current: double>>,
        battery_temp double, {SAMPLE_LINEAGE_SCHEMA}""",
    day="collect_date",
    key=SAMPLE_KEY,
    version=SAMPLE_VERSION_COLUMNS,
    sort_by=("vin", "collect_time"),
    buckets=32,
)

BEHAVIOR = TableSpec(
    "fact_behavior",
    "Risky driving events with their labels and risk levels.",
    """log_id bigint, event_id string, vin string, vehicle_sk string, user_id string, model_name string,
    province_code string, city_code string, event_time timestamp, event_date date, event_hour int, risk_type string,
    event_type string, risk_level string, duration_sec int, start_speed double, end_speed double, max_speed double,
    acceleration_g double, acceleration_ms2 double, turn_angle double, g_value double, lat double, lon double,
    province string, city string, weather string, road_type string, etl_date date""",
    internal="load_time timestamp",
    day="event_date",
    key=("event_time", "vin", "risk_type"),
    version=("log_id",),
    sort_by=("vin", "event_time"),
)

STATUS_POWERED_ON = 1
HIGH_RISK_G = 0.6
MEDIUM_RISK_G = 0.4
KMH_PER_METRE_PER_SECOND = 3.6


def running_samples(telemetry: DataFrame) -> DataFrame:
    """Decode telemetry samples with a valid VIN length. Suspect readings are flagged, not dropped."""
    main_motor = get("motors", 0)
    lat, lon = col("lat"), col("lon")
    decoded_df = build_samples(
        filter_valid_vin_length(telemetry),
        "vehicle_status",
        "charge_status",
        "run_mode",
        "speed",
        "dc_status",
        "gear_position",
        "insulation_res",
        "brake_pedal_status",
        "gps_status",
        "motors",
        odometer=units.kilometres("odometer"),
        total_voltage=units.volts("total_voltage"),
        total_current=units.amperes("total_current"),
        soc=units.percentage("soc"),
        accelerator_pedal=units.percentage("accelerator_pedal"),
        main_motor_speed=main_motor["motor_speed"],
        main_motor_torque=units.newton_metres(main_motor["motor_torque"]),
        main_motor_temp=units.celsius(main_motor["motor_temp"]),
        main_controller_temp=units.celsius(main_motor["controller_temp"]),
        battery_temp=units.celsius(array_max("probe_temp_list")),
        lat=units.degrees("lat"),
        lon=units.degrees("lon"),
    )
    quality_flag = (
        when(has_gps_drift(lat, lon), "GPS_DRIFT")
        .when(~all_not_null("total_voltage", "soc"), "CRITICAL_FIELD_NULL")
        .otherwise("NORMAL")
    )
    return decoded_df.select(
        "*",
        *alias_columns(
            collect_hour=utc_hour("collect_time"),
            is_valid_gps=to_flag(~is_invalid_gps_fix(lat, lon, col("gps_status"))),
            data_quality_flag=quality_flag,
        ),
    )


def build_behavior_events(risk_events: DataFrame) -> DataFrame:
    """Deduplicate risk events to their latest version, then add labels and risk levels.

    Despite its name, ``acceleration_g`` is the speed change per second multiplied by 3.6, because dashboards depend
    on that scale. ``acceleration_ms2`` is the physical acceleration.
    """
    events_df = latest(
        risk_events.filter(all_not_null("vin", "event_time")),
        BEHAVIOR.key,
        BEHAVIOR.version,
    )
    g_value = col("g_value")
    speed_change_per_sec = ratio(
        F.abs(col("end_speed") - col("start_speed")), "duration"
    )
    return events_df.select(
        "log_id",
        "vin",
        "user_id",
        "event_time",
        "risk_type",
        "start_speed",
        "end_speed",
        "max_speed",
        "turn_angle",
        "g_value",
        "province",
        "city",
        "weather",
        "road_type",
        *alias_columns(
            event_id=hash_key("vin", format_utc_timestamp("event_time"), "risk_type"),
            event_date=utc_day("event_time"),
            event_hour=utc_hour("event_time"),
            event_type=get_risk_label("risk_type"),
            risk_level=when(g_value >= HIGH_RISK_G, "HIGH")
            .when(g_value >= MEDIUM_RISK_G, "MEDIUM")
            .otherwise("LOW"),
            duration_sec="duration",
            acceleration_g=speed_change_per_sec * KMH_PER_METRE_PER_SECOND,
            acceleration_ms2=speed_change_per_sec / KMH_PER_METRE_PER_SECOND,
            lat=units.degrees("lat"),
            lon=units.degrees("lon"),
            etl_date="dt",
        ),
    )
