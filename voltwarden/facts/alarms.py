"""Alarm fact table: one row for each fault code in each sample."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_max, explode_outer

from voltwarden.facts.samples import (
    SAMPLE_LINEAGE_SCHEMA,
    SAMPLE_VERSION_COLUMNS,
    build_samples,
)
from voltwarden.functions import units
from voltwarden.functions.columns import is_non_empty, hash_key, label, alias_columns
from voltwarden.functions.times import utc_hour, format_utc_timestamp
from voltwarden.operators.history import join_daily_snapshot
from voltwarden.sources.warehouse import TableSpec

ALARMS = TableSpec(
    "fact_alarms",
    "Reported fault codes with their meaning and the vehicle's state at that moment.",
    """alarm_record_id string, vin string, vehicle_sk string, model_name string, alarm_time timestamp,
    alarm_date date, alarm_hour int, fault_hex_code string, fault_level int, alarm_level int, fault_name string,
    fault_category string, solution_guide string, is_safety_related int, speed double, soc double,
    total_voltage double, total_current double, max_temp double, lat double, lon double, etl_date date""",
    internal=SAMPLE_LINEAGE_SCHEMA,
    day="alarm_date",
    key=("alarm_time", "vin"),
    version=SAMPLE_VERSION_COLUMNS,
    sort_by=("vin", "alarm_time"),
)

# Maps the control unit that raises a fault to the fault category.
FAULT_CATEGORIES = {"BMS": "BATTERY", "MCU": "MOTOR", "VCU": "VEHICLE"}
SEVERE_LEVEL = 3


def alarm_rows(telemetry: DataFrame) -> DataFrame:
    """Explode each sample's fault codes, keeping duplicates. A sample without codes yields one tombstone row.

    ``fault_level`` comes from the telemetry report, not the fault code lookup table.
    """
    samples = build_samples(
        telemetry,
        "fault_codes",
        "alarm_level",
        "speed",
        is_removed=~is_non_empty("fault_codes"),
        soc=units.percentage("soc"),
        total_voltage=units.volts("total_voltage"),
        total_current=units.amperes("total_current"),
        max_temp=units.celsius(array_max("probe_temp_list")),
        lat=units.degrees("lat"),
        lon=units.degrees("lon"),
    ).withColumnsRenamed({"collect_time": "alarm_time", "collect_date": "alarm_date"})
    faults = samples.withColumn("fault_hex_code", explode_outer("fault_codes")).drop(
        "fault_codes"
    )
    return faults.select(
        "*",
        *alias_columns(
            alarm_record_id=hash_key(
                "vin", format_utc_timestamp("alarm_time"), "fault_hex_code"
            ),
            alarm_hour=utc_hour("alarm_time"),
            fault_level="alarm_level",
        ),
    )


def with_fault_details(alarms: DataFrame, faults: DataFrame) -> DataFrame:
    """Join fault code details as of each alarm's arrival date. Unmatched codes get nulls."""
    fault_lookup = faults.select(
        "dt",
        "solution_guide",
        "is_safety_related",
        *alias_columns(
            fault_hex_code="code",
            fault_name="description",
            fault_category=label("system_module", FAULT_CATEGORIES, "OTHER"),
        ),
    )
    return join_daily_snapshot(alarms, fault_lookup, "fault_hex_code")
