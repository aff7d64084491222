"""Nested schemas for the five JSON logs, and parsers that convert their raw lines to typed tables.

A line is a valid record only if it is exactly one well-formed JSON object. Within a record, a missing or mistyped
field becomes null without affecting the other fields. Numbers are parsed by value, regardless of notation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    coalesce,
    col,
    flatten,
    from_json,
    get,
    schema_of_variant,
    sort_array,
    struct,
    transform,
    when,
)

from voltwarden.functions.columns import label, alias_columns, fill_null
from voltwarden.functions.json_text import (
    is_json,
    is_object,
    explode_json_fields,
    parse_record_sql,
)
from voltwarden.functions.risk_types import normalize_risk_type
from voltwarden.functions.times import (
    from_epoch_millis,
    seconds_between,
    utc_day,
    to_whole_minutes,
)

LOG_SCHEMAS = {
    "vehicle_track": """
        common struct<vin: string, iccid: string, msg_id: string, collect_time: bigint, receive_time: bigint>,
        vehicle struct<status: int, charge_status: int, run_mode: int, speed: double, odometer: double,
            total_voltage: double, total_current: double, soc: double, insulation_r: int, dc_status: int>,
        motors array<struct<seq: int, status: int, rpm: double, torque: double, temp: double, ctrl_temp: double,
            bus_vol: double, bus_curr: double>>,
        location struct<lon: double, lat: double, alt: double, heading: double, gps_status: int>,
        bms struct<pack_vol: double, pack_curr: double, soc: double, sxh: double, max_vol_sys: int,
            max_vol_code: int, max_vol: double, min_vol: double, max_temp: double, min_temp: double>,
        cells array<struct<sys_seq: int, vol_list: array<double>>>,
        temps array<struct<sys_seq: int, probe_list: array<double>>>,
        alarm struct<max_level: int, alarm_bits: string, fault_codes: array<string>>,
        charging struct<chg_vol: double, chg_curr: double, chg_temp: double>""",
    "sys_event": """
        common struct<vin: string, ts: bigint, msg_id: string>, event_type string,
        login struct<iccid: string, proto_ver: string, sys_code: string, soft_ver: string>,
        logout struct<serial_no: int, duration: int>,
        error struct<err_code: int, err_msg: string, raw_log: string>""",
    "safety_risk": """
        vin string, event_time bigint, risk_source string, risk_type string,
        metrics struct<start_speed: double, end_speed: double, g_value: double, duration_ms: int, confidence: double>,
        location struct<lat: double, lon: double, road_type: string>""",
    "charging_session": """
        vin string, session_id string, station_id string, start_time bigint, end_time bigint, start_soc double,
        end_soc double, energy_charged double, stop_reason int, max_temp_during double, avg_curr double""",
    "app_feedback": """
        user_id string, vin string, submit_time bigint, app_ver string, phone_model string, feedback_type string,
        content string, media_urls array<string>, geo_info struct<lat: double, lon: double, city: string>""",
}

# Settlement stop reason codes: 1 fully charged, 2 unplugged, 3 fault, 4 out of credit.
SETTLEMENT_OUTCOMES = {1: "COMPLETED", 2: "COMPLETED", 3: "ABNORMAL", 4: "COMPLETED"}


def parse_records(lines: DataFrame, topic: str) -> DataFrame:
    """Return the valid lines of one topic, with their top-level JSON fields added as columns."""
    return lines.filter(col("topic") == topic).select(
        "*", explode_json_fields("line", LOG_SCHEMAS[topic], parse_record_sql)
    )


def with_rejection_reason(lines: DataFrame) -> DataFrame:
    """Add a ``reason`` column: BLANK, NOT_OBJECT or MALFORMED for invalid lines, and null for valid ones."""
    reason = (
        when(is_object("line"), None)
        .when(fill_null("line", "").rlike(r"\A[ \t]*\z"), "BLANK")
        .when(is_json("line"), "NOT_OBJECT")
        .otherwise("MALFORMED")
    )
    return lines.withColumn("reason", reason)


def parse_vehicle_reports(lines: DataFrame) -> DataFrame:
    """Parse telemetry records, with ``cells`` and ``temps`` as arrays of (``number``, ``readings``) sorted by subsystem."""
    return parse_records(lines, "vehicle_track").withColumns(
        {
            "cells": _sort_subsystems("cells", "vol_list"),
            "temps": _sort_subsystems("temps", "probe_list"),
        }
    )


def receive_time() -> Column:
    """Return the platform receive time recorded in a vehicle report, falling back to the line's arrival time."""
    return coalesce(from_epoch_millis("common.receive_time"), "arrival_time")


def _sort_subsystems(subsystems_column: str, readings_field: str) -> Column:
    def numeric_or_null(value: Column) -> Column:
        return when(
            ~schema_of_variant(value).isin("STRING", "BOOLEAN"),
            value.try_cast("double"),
        )

    def to_sortable_struct(subsystem: Column, position: Column) -> Column:
        number = subsystem["sys_seq"]
        # A single unparseable reading nulls the whole array, so reparse it as variants and cast each element.
        variants = from_json(
            "line",
            f"{subsystems_column} array<struct<{readings_field}: array<variant>>>",
        )[subsystems_column]
        readings = coalesce(
            subsystem[readings_field],
            transform(get(variants, position)[readings_field], numeric_or_null),
        )
        return struct(
            *alias_columns(
                unnumbered=number.isNull(),
                number=number,
                position=position,
                readings=readings,
            )
        )

    return sort_array(transform(subsystems_column, to_sortable_struct))


def flatten_pack_readings(subsystems_column: str) -> Column:
    """Flatten a report's variable-length subsystem arrays into one array for the whole battery pack."""
    return coalesce(
        flatten(array_compact(f"{subsystems_column}.readings")),
        array().cast("array<double>"),
    )


def parse_flat_telemetry(lines: DataFrame) -> DataFrame:
    """Parse nested vehicle reports into flat columns, keeping their original physical units."""
    main_motor = get("motors", 0)
    return parse_vehicle_reports(lines).select(
        "log_id",
        *alias_columns(
            vin="common.vin",
            msg_id="common.msg_id",
            collect_time=from_epoch_millis("common.collect_time"),
            vehicle_status="vehicle.status",
            charge_status="vehicle.charge_status",
            run_mode="vehicle.run_mode",
            speed="vehicle.speed",
            odometer="vehicle.odometer",
            total_voltage="vehicle.total_voltage",
            total_current="vehicle.total_current",
            soc="vehicle.soc",
            insulation_res="vehicle.insulation_r",
            lat="location.lat",
            lon="location.lon",
            gps_status="location.gps_status",
            pack_voltage="bms.pack_vol",
            pack_current="bms.pack_curr",
            soh="bms.sxh",
            alarm_level="alarm.max_level",
            alarm_bits="alarm.alarm_bits",
            fault_codes="alarm.fault_codes",
            chg_temp="charging.chg_temp",
            motor_cnt=fill_null(array_size("motors"), 0),
            main_motor_speed=main_motor["rpm"],
            main_motor_temp=main_motor["temp"],
            cell_voltages=flatten_pack_readings("cells"),
            cell_temps=flatten_pack_readings("temps"),
        ),
    )


def parse_system_events(lines: DataFrame) -> DataFrame:
    """Parse terminal login, logout and error events into one table."""
    return parse_records(lines, "sys_event").select(
        "log_id",
        "common.vin",
        "common.msg_id",
        from_epoch_millis("common.ts").alias("event_time"),
        "event_type",
        "login.*",
        "logout.serial_no",
        col("logout.duration").alias("duration_sec"),
        "error.*",
        utc_day("arrival_time").alias("dt"),
    )


def parse_risk_reports(lines: DataFrame) -> DataFrame:
    """Parse reported risk events, normalizing type names and converting durations to seconds."""
    return parse_records(lines, "safety_risk").select(
        "log_id",
        "vin",
        from_epoch_millis("event_time").alias("event_time"),
        "risk_source",
        normalize_risk_type("risk_type").alias("risk_type"),
        "metrics.start_speed",
        "metrics.end_speed",
        "metrics.g_value",
        "metrics.confidence",
        (col("metrics.duration_ms") / 1000).alias("duration_sec"),
        "location.*",
        utc_day("arrival_time").alias("dt"),
    )


def parse_charge_settlements(lines: DataFrame) -> DataFrame:
    """Parse settled charging sessions and derive their duration and status."""
    start = from_epoch_millis("start_time")
    end = from_epoch_millis("end_time")
    return parse_records(lines, "charging_session").select(
        "log_id",
        "session_id",
        "vin",
        "station_id",
        *alias_columns(
            start_time=start,
            end_time=end,
            charge_duration_min=to_whole_minutes(seconds_between(start, end)),
        ),
        "start_soc",
        "end_soc",
        "energy_charged",
        "stop_reason",
        label("stop_reason", SETTLEMENT_OUTCOMES, "UNKNOWN").alias("session_status"),
        "max_temp_during",
        "avg_curr",
        utc_day("arrival_time").alias("dt"),
    )


def app_feedback(lines: DataFrame) -> DataFrame:
    """Parse in-app user feedback, including media URLs and location."""
    return parse_records(lines, "app_feedback").select(
        "log_id",
        "user_id",
        "vin",
        from_epoch_millis("submit_time").alias("submit_time"),
        "app_ver",
        "phone_model",
        "feedback_type",
        "content",
        "media_urls",
        "geo_info.*",
        utc_day("arrival_time").alias("dt"),
    )


def deduplicate_lines(lines: DataFrame) -> DataFrame:
    """Deduplicate by topic and line text so that redelivered lines are not double-counted."""
    return lines.groupBy("topic", "line").agg(
        *alias_columns(log_id=F.min("log_id"), arrival_time=F.min("arrival_time"))
    )
