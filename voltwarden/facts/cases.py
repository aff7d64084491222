"""Fact tables built from the CDC feed: the latest state of work orders, complaints, accidents and repairs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import regexp_extract

from voltwarden.functions import units
from voltwarden.functions.columns import alias_columns
from voltwarden.functions.json_text import number, whole_number
from voltwarden.functions.times import (
    DAY,
    HOUR,
    from_epoch_millis,
    from_utc_text,
    utc_day,
    whole_seconds_between,
)
from voltwarden.operators.versions import drop_tombstones
from voltwarden.sources.changes import (
    CHANGE_VERSION_COLUMNS,
    epoch_time,
    filter_inserts_and_updates,
    get_latest_changes,
    text,
)
from voltwarden.sources.warehouse import TableSpec

CDC_LINEAGE_SCHEMA = "ts bigint, log_id bigint, load_time timestamp"

WORKORDERS = TableSpec(
    "fact_workorders",
    "The current state of each alarm work order, kept under the day it was created.",
    """workorder_id string, vin string, vehicle_sk string, alarm_record_id string, user_id string,
    alarm_trigger_time timestamp, create_time_wo timestamp, assign_time timestamp, contact_user_time timestamp,
    rescue_arrive_time timestamp, close_time timestamp, create_date date, response_lag_sec bigint,
    handle_duration_hour double, workorder_status string, priority string, handle_result string, feedback_score int,
    is_resolved int, operator_id string, rescue_team_id string, lat double, lon double, etl_date date,
    update_time timestamp""",
    internal=CDC_LINEAGE_SCHEMA,
    day="create_date",
    key=("workorder_id",),
    version=CHANGE_VERSION_COLUMNS,
)

COMPLAINTS = TableSpec(
    "fact_complaints",
    "The current state of each safety complaint, kept under the day it was submitted.",
    """complaint_id string, user_id string, vin string, vehicle_sk string, complaint_type string,
    complaint_channel string, severity_level string, submit_time timestamp, accept_time timestamp,
    verify_time timestamp, resolve_time timestamp, close_time timestamp, callback_time timestamp, submit_date date,
    response_lag_hour double, handle_duration_day double, complaint_status string, is_quality_issue int,
    resolution_type string, compensation_amount double, user_satisfaction int, is_escalated int, handler_id string,
    department string, province string, city string, etl_date date, update_time timestamp""",
    internal=CDC_LINEAGE_SCHEMA,
    day="submit_date",
    key=("complaint_id",),
    version=CHANGE_VERSION_COLUMNS,
)

ACCIDENTS = TableSpec(
    "fact_accidents",
    "The current state of each reported accident, kept under the day it happened.",
    """report_id string, vin string, vehicle_sk string, model_name string, owner_id string, city_code string,
    accident_time timestamp, accident_date date, accident_level string, road_condition string, weather string,
    is_fire int, casualties int, lat double, lon double""",
    internal=f"etl_date date, {CDC_LINEAGE_SCHEMA}",
    day="accident_date",
    key=("report_id",),
    version=CHANGE_VERSION_COLUMNS,
)

DELETED_ACCIDENTS = TableSpec(
    "deleted_accidents",
    "Deletes of accident reports by arrival day, so that an older change arriving later cannot revive a report.",
    "report_id string, ts bigint, log_id bigint, is_removed boolean, etl_date date",
    day="etl_date",
)

_WORKORDER_FIELDS = {
    **dict.fromkeys(
        ["vin", "alarm_record_id", "user_id", "status", "priority", "handle_result"],
        text,
    ),
    **dict.fromkeys(["operator_id", "rescue_team_id"], text),
    **dict.fromkeys(
        ["alarm_trigger_time", "create_time", "assign_time", "contact_user_time"],
        epoch_time,
    ),
    **dict.fromkeys(["rescue_arrive_time", "close_time"], epoch_time),
    **dict.fromkeys(["feedback_score", "is_resolved"], whole_number),
    **dict.fromkeys(["lat", "lon"], number),
}

_COMPLAINT_FIELDS = {
    **dict.fromkeys(
        [
            "user_id",
            "vin",
            "complaint_type",
            "complaint_channel",
            "severity_level",
            "status",
        ],
        text,
    ),
    **dict.fromkeys(
        ["resolution_type", "handler_id", "department", "province", "city"], text
    ),
    **dict.fromkeys(
        ["submit_time", "accept_time", "verify_time", "resolve_time"], epoch_time
    ),
    **dict.fromkeys(["close_time", "callback_time"], epoch_time),
    **dict.fromkeys(
        ["is_quality_issue", "user_satisfaction", "is_escalated"], whole_number
    ),
    "compensation_amount": number,
}

_ACCIDENT_FIELDS = {
    **dict.fromkeys(
        ["vin", "location", "accident_level", "road_condition", "weather"], text
    ),
    **dict.fromkeys(["is_fire", "casualties"], whole_number),
    "accident_time": from_utc_text,
}

_REPAIR_FIELDS = {
    **dict.fromkeys(["vin", "repair_parts_list"], text),
    **dict.fromkeys(["repair_start_time", "repair_end_time"], from_utc_text),
    "cost": number,
}

_LON_LAT_PATTERN = r"\A(-?\d+(?:\.\d+)?),(-?\d+(?:\.\d+)?)\z"


def get_current_workorders(change_log: DataFrame) -> DataFrame:
    """Return the latest state of each work order, with its response lag and handling duration."""
    orders = drop_tombstones(
        get_latest_changes(
            filter_inserts_and_updates(change_log), "alarm_handling", _WORKORDER_FIELDS
        )
    )
    return orders.select(
        "*",
        *alias_columns(
            create_date=utc_day("create_time"),
            response_lag_sec=whole_seconds_between("alarm_trigger_time", "create_time"),
            handle_duration_hour=whole_seconds_between("create_time", "close_time")
            / HOUR,
            update_time=from_epoch_millis("ts"),
        ),
    ).withColumnsRenamed(
        {"create_time": "create_time_wo", "status": "workorder_status"}
    )


def get_current_complaints(change_log: DataFrame) -> DataFrame:
    """Return the latest state of each complaint, with its response lag and handling duration."""
    complaints = drop_tombstones(
        get_latest_changes(
            filter_inserts_and_updates(change_log),
            "safety_complaint",
            _COMPLAINT_FIELDS,
        )
    )
    return complaints.withColumns(
        {
            "submit_date": utc_day("submit_time"),
            "response_lag_hour": whole_seconds_between("submit_time", "accept_time")
            / HOUR,
            "handle_duration_day": whole_seconds_between("submit_time", "close_time")
            / DAY,
            "compensation_amount": units.MONEY_ENCODING("compensation_amount"),
            "update_time": from_epoch_millis("ts"),
        }
    ).withColumnRenamed("status", "complaint_status")


def get_latest_accident_changes(change_log: DataFrame) -> DataFrame:
    """Return the latest change per accident report, parsing "lon,lat" locations. Addresses get null coordinates."""

    def extract_coordinate(group_index: int) -> Column:
        return regexp_extract("location", _LON_LAT_PATTERN, group_index).try_cast(
            "double"
        )

    return (
        get_latest_changes(change_log, "accident_report", _ACCIDENT_FIELDS)
        .select(
            "*",
            *alias_columns(
                accident_date=utc_day("accident_time"),
                lon=extract_coordinate(1),
                lat=extract_coordinate(2),
            ),
        )
        .drop("location")
    )


def get_current_repairs(change_log: DataFrame) -> DataFrame:
    """Return the latest state of each maintenance order, excluding deleted orders."""
    return drop_tombstones(
        get_latest_changes(change_log, "maintenance_order", _REPAIR_FIELDS)
    )
