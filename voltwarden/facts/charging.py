"""Charging fact tables: one row per session, and the telemetry samples collected while charging."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, col, when

from voltwarden.dimensions.equipment import enrich_stations
from voltwarden.facts.samples import (
    SAMPLE_KEY,
    SAMPLE_LINEAGE_SCHEMA,
    SAMPLE_VERSION_COLUMNS,
    build_samples,
)
from voltwarden.functions import units
from voltwarden.functions.aggregates import positive_or_null, ratio
from voltwarden.functions.columns import (
    to_flag,
    label,
    alias_columns,
    fill_null,
    all_not_null,
)
from voltwarden.functions.times import (
    HOUR,
    utc_day,
    to_whole_minutes,
    whole_seconds_between,
)
from voltwarden.operators.history import join_daily_snapshot
from voltwarden.operators.intervals import join_covering_interval
from voltwarden.operators.skew import Salting
from voltwarden.operators.versions import latest
from voltwarden.sources.inputs import SESSION_STATUSES
from voltwarden.sources.warehouse import TableSpec

SESSIONS = TableSpec(
    "fact_charge_sessions",
    "The current state of each charging session, kept under the day it was plugged in.",
    """session_id string, vin string, vehicle_sk string, user_id string, pile_id string, station_id string,
    station_name string, lat double, lon double, province string, city string, plug_in_time timestamp,
    start_charge_time timestamp, end_charge_time timestamp, pull_out_time timestamp, plug_in_date date,
    wait_duration_min bigint, charge_duration_min bigint, total_duration_min bigint, start_soc double,
    end_soc double, soc_gain double, charged_energy double, charged_amount double, avg_power double,
    session_status string, stop_reason string, is_abnormal_stop int, etl_date date""",
    internal="log_id bigint, load_time timestamp",
    day="plug_in_date",
    key=("session_id",),
    version=("etl_date", "log_id"),
)

MONITOR = TableSpec(
    "fact_charge_monitor",
    "Samples taken while charging, each linked to its session.",
    """vin string, vehicle_sk string, session_id string, charger_id string, station_id string, station_name string,
    collect_time timestamp, collect_date date, charging_voltage double, charging_current double,
    charging_power double, soc double, pack_voltage double, pack_current double, max_cell_temp double,
    avg_cell_temp double, bms_charge_status int, charge_status int, lat double, lon double, is_over_temp int,
    is_over_current int, etl_date date""",
    internal=f"plug_in_date date, {SAMPLE_LINEAGE_SCHEMA}",
    day="collect_date",
    key=SAMPLE_KEY,
    version=SAMPLE_VERSION_COLUMNS,
    sort_by=("vin", "collect_time"),
)

LOGGED_CHARGING = TableSpec(
    "logged_charging_samples",
    "Logged samples that say they were charging, whether or not a pile has reported the connection yet.",
    """vin string, collect_time timestamp, collect_date date, charging_voltage double, charging_current double,
    charging_power double, soc double, pack_voltage double, pack_current double, max_cell_temp double,
    avg_cell_temp double, bms_charge_status int, charge_status int, lat double, lon double, is_over_temp int,
    is_over_current int, etl_date date""",
    internal=SAMPLE_LINEAGE_SCHEMA,
    day="collect_date",
    key=SAMPLE_KEY,
    version=SAMPLE_VERSION_COLUMNS,
)

# Telemetry charge_status codes for charging while parked (1) and while driving (2).
CHARGING_STATUSES = (1, 2)

# Charging thresholds in degrees Celsius and amperes. Only readings strictly above a threshold are flagged.
CHARGING_TEMP_LIMIT = 50
CHARGING_CURRENT_LIMIT = 200


def get_current_sessions(reports: DataFrame) -> DataFrame:
    """Deduplicate to the latest report per session by arrival order and decode its fields."""
    status = label("session_status", SESSION_STATUSES, "UNKNOWN")
    charging_seconds = whole_seconds_between("start_charge_time", "end_charge_time")
    return latest(
        reports.filter(all_not_null("session_id")), ["session_id"], ["dt", "log_id"]
    ).select(
        "session_id",
        "vin",
        "user_id",
        "pile_id",
        "station_id",
        "stop_reason",
        "log_id",
        "plug_in_time",
        "start_charge_time",
        "end_charge_time",
        "pull_out_time",
        *alias_columns(
            plug_in_date=utc_day("plug_in_time"),
            wait_duration_min=to_whole_minutes(
                whole_seconds_between("plug_in_time", "start_charge_time")
            ),
            charge_duration_min=to_whole_minutes(charging_seconds),
            total_duration_min=to_whole_minutes(
                whole_seconds_between("plug_in_time", "pull_out_time")
            ),
            start_soc=units.percentage("start_soc"),
            end_soc=units.percentage("end_soc"),
            soc_gain=units.percentage.spread("end_soc", "start_soc"),
            charged_energy=units.kilowatt_hours("charged_energy"),
            charged_amount=units.MONEY_ENCODING("charged_amount"),
            avg_power=ratio(
                units.kilowatt_hours("charged_energy"),
                positive_or_null(charging_seconds),
                per=HOUR,
            ),
            session_status=status,
            is_abnormal_stop=to_flag(status == "ABNORMAL"),
            etl_date="dt",
        ),
    )


def with_station(
    df: DataFrame, stations: DataFrame, *columns: str, salting: Salting | None = None
) -> DataFrame:
    """Join ``columns`` from the station snapshot for each row's arrival date."""
    return join_daily_snapshot(
        df,
        enrich_stations(stations).select("station_id", "dt", *columns),
        "station_id",
        salting,
    )


def charging_samples(telemetry: DataFrame, needs_charger: bool = True) -> DataFrame:
    """Decode samples with a charging status and, if ``needs_charger``, a charger ID. All others become tombstones."""
    is_charging = fill_null(col("charge_status").isin(*CHARGING_STATUSES), False)
    if needs_charger:
        is_charging &= all_not_null("charger_id")
    voltage = units.volts("total_voltage")
    current = units.amperes("total_current")
    max_temp = units.celsius(array_max("probe_temp_list"))
    return build_samples(
        telemetry,
        "charger_id",
        "station_id",
        "bms_charge_status",
        "charge_status",
        is_removed=~is_charging,
        charging_voltage=voltage,
        charging_current=current,
        charging_power=voltage * F.abs(current) / 1000,
        soc=units.percentage("soc"),
        pack_voltage=units.volts("pack_voltage"),
        pack_current=units.amperes("pack_current"),
        max_cell_temp=max_temp,
        avg_cell_temp=when(is_charging, units.celsius.mean("probe_temp_list")),
        lat=units.degrees("lat"),
        lon=units.degrees("lon"),
        is_over_temp=to_flag(max_temp > CHARGING_TEMP_LIMIT),
        is_over_current=to_flag(F.abs(current) > CHARGING_CURRENT_LIMIT),
    )


def with_session(
    samples: DataFrame, sessions: DataFrame, calendar: DataFrame | None = None
) -> DataFrame:
    """Add the ID and plug-in date of the session covering each sample, using the latest plug-in if sessions overlap.

    ``calendar`` is an optional superset of the samples that is cheaper to compute, such as the raw reports.
    """
    rank_by = ["plug_in_time", "session_id"]
    joined = join_covering_interval(
        samples,
        sessions,
        "vin",
        "collect_time",
        "plug_in_time",
        "pull_out_time",
        rank_by,
        calendar,
    )
    return joined.select(
        *samples.columns,
        *alias_columns(
            session_id="covering.session_id",
            plug_in_date=utc_day("covering.plug_in_time"),
        ),
    )
