"""Convert nested JSON logs to the flat, encoded input tables, for deployments that receive only the logs.

Columns missing from the logs, such as gear position, are null. A sample's charger is derived from charging pile events.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    array_min,
    array_position,
    coalesce,
    col,
    lit,
    md5,
    rint,
    struct,
    transform,
    when,
)
from pyspark.sql.types import StructType

from voltwarden.functions import units
from voltwarden.functions.columns import (
    ColumnOrName,
    as_column,
    label,
    alias_columns,
    all_not_null,
)
from voltwarden.functions.times import from_epoch_millis
from voltwarden.operators.combine import union_by_name
from voltwarden.operators.sequences import forward_fill
from voltwarden.session import stash
from voltwarden.sources import logs
from voltwarden.sources.inputs import PLUG_IN, PULL_OUT, SCHEMAS, SESSION_STATUSES
from voltwarden.sources.landing import with_arrival_partitions

# Labels for settlement stop reason codes. The code for insufficient credit is unmapped.
STOP_REASONS = {1: "FULL", 2: "USER", 3: "FAULT"}

# Telemetry columns with no corresponding log field.
UNLOGGED_TELEMETRY_COLUMNS = (
    "gear_position",
    "accelerator_pedal",
    "brake_pedal_status",
    "bms_charge_status",
)


def _conform_to_schema(table: str, df: DataFrame, **columns: ColumnOrName) -> DataFrame:
    """Cast to the schema of ``table``, taking each field from ``columns``, else from ``df`` by name, else as null."""
    schema = StructType.fromDDL(SCHEMAS[table])
    column_mapping = {
        name: name if name in df.columns else lit(None) for name in schema.names
    } | columns
    return df.select(
        *(
            as_column(column_mapping[field.name])
            .try_cast(field.dataType)
            .alias(field.name)
            for field in schema
        )
    )


def _locate_extreme_reading(subsystems_column: str, highest: bool) -> Column:
    """Return the ``subsystem`` and ``position`` of the highest or lowest reading, taking the first on ties."""

    def locate_in_subsystem(subsystem: Column) -> Column:
        value = (array_max if highest else array_min)(subsystem["readings"])
        position = array_position(subsystem["readings"], value)
        sort_key = -value if highest else value
        return when(
            value.isNotNull(),
            struct(
                *alias_columns(
                    rank=sort_key, subsystem=subsystem["number"], position=position
                )
            ),
        )

    return array_min(transform(subsystems_column, locate_in_subsystem))


def _encode_motor(motor: Column) -> Column:
    return struct(
        *alias_columns(
            motor_seq=motor["seq"],
            motor_status=motor["status"],
            controller_temp=units.celsius.encode(motor["ctrl_temp"]),
            motor_speed=rint(motor["rpm"]),
            motor_torque=units.newton_metres.encode(motor["torque"]),
            motor_temp=units.celsius.encode(motor["temp"]),
            input_voltage=units.volts.encode(motor["bus_vol"]),
            dc_bus_current=units.amperes.encode(motor["bus_curr"]),
        )
    )


def as_telemetry(lines: DataFrame) -> DataFrame:
    """Convert vehicle reports to ``telemetry`` rows, deriving unreported min/max locations from the reading arrays."""
    extreme_locations = {
        ("min_voltage_system_no", "min_voltage_cell_no"): _locate_extreme_reading(
            "cells", highest=False
        ),
        ("max_temp_system_no", "max_temp_probe_no"): _locate_extreme_reading(
            "temps", highest=True
        ),
        ("min_temp_system_no", "min_temp_probe_no"): _locate_extreme_reading(
            "temps", highest=False
        ),
    }
    return _conform_to_schema(
        "telemetry",
        with_arrival_partitions(logs.parse_vehicle_reports(lines)),
        msg_id=coalesce("common.msg_id", md5("line")),
        vin="common.vin",
        collect_time=from_epoch_millis("common.collect_time"),
        receive_time=logs.receive_time(),
        vehicle_status="vehicle.status",
        charge_status="vehicle.charge_status",
        run_mode="vehicle.run_mode",
        dc_status="vehicle.dc_status",
        speed="vehicle.speed",
        odometer=units.kilometres.encode("vehicle.odometer"),
        total_voltage=units.volts.encode("vehicle.total_voltage"),
        total_current=units.amperes.encode("vehicle.total_current"),
        soc=units.percentage.encode("vehicle.soc"),
        insulation_res="vehicle.insulation_r",
        motors=transform("motors", _encode_motor),
        lat=units.degrees.encode("location.lat"),
        lon=units.degrees.encode("location.lon"),
        gps_status="location.gps_status",
        pack_voltage=units.volts.encode("bms.pack_vol"),
        pack_current=units.amperes.encode("bms.pack_curr"),
        soh=units.percentage.encode("bms.sxh"),
        cell_volt_list=transform(
            logs.flatten_pack_readings("cells"), units.cell_volts.encode
        ),
        probe_temp_list=transform(
            logs.flatten_pack_readings("temps"), units.celsius.encode
        ),
        max_voltage_value=units.cell_volts.encode("bms.max_vol"),
        max_voltage_system_no="bms.max_vol_sys",
        max_voltage_cell_no="bms.max_vol_code",
        min_voltage_value=units.cell_volts.encode("bms.min_vol"),
        max_temp_value=units.celsius.encode("bms.max_temp"),
        min_temp_value=units.celsius.encode("bms.min_temp"),
        alarm_level="alarm.max_level",
        fault_codes="alarm.fault_codes",
        **{
            subsystem: location["subsystem"]
            for (subsystem, _), location in extreme_locations.items()
        },
        **{
            position: location["position"]
            for (_, position), location in extreme_locations.items()
        },
    )


def with_charger(reports: DataFrame, charge_events: DataFrame) -> DataFrame:
    """Set ``charger_id`` and ``station_id`` on vehicle reports, which do not identify the charging pile themselves.

    Each report is as-of joined to the vehicle's latest plug-in or pull-out at or before its collection time. Ties go to
    the pull-out, then to the later log offset. Both columns are null after a pull-out and before the first event.
    """
    event_type = col("event_type")
    connection = struct(
        (event_type == PULL_OUT).alias("is_over"), "log_id", "pile_id", "station_id"
    )
    plug_events = charge_events.filter(
        event_type.isin(PLUG_IN, PULL_OUT) & all_not_null("vin", "event_time")
    )
    plug_events = plug_events.select(
        "vin",
        *alias_columns(
            collect_time="event_time", _connection=connection, _is_switch=lit(True)
        ),
    )

    reports = stash(reports)
    has_join_keys = all_not_null("vin", "collect_time")
    timeline = forward_fill(
        union_by_name(reports.filter(has_join_keys), plug_events),
        ["vin"],
        "collect_time",
        "_connection",
    )
    active_connection = when(~col("_connection.is_over"), col("_connection"))
    return (
        union_by_name(
            timeline.filter("_is_switch IS NULL"), reports.filter(~has_join_keys)
        )
        .withColumns(
            {
                "charger_id": active_connection["pile_id"],
                "station_id": active_connection["station_id"],
            }
        )
        .drop("_connection", "_is_switch")
    )


def as_risk_events(lines: DataFrame) -> DataFrame:
    """Convert logged risk events to ``risk_events`` rows."""
    coordinates = {name: units.degrees.encode(name) for name in ("lat", "lon")}
    return _conform_to_schema(
        "risk_events",
        logs.parse_risk_reports(lines),
        duration=rint("duration_sec"),
        **coordinates,
    )


def as_charge_sessions(lines: DataFrame) -> DataFrame:
    """Convert settlements to ``charge_sessions`` rows, reusing start and end times as plug-in and pull-out times."""
    return _conform_to_schema(
        "charge_sessions",
        logs.parse_charge_settlements(lines),
        plug_in_time="start_time",
        start_charge_time="start_time",
        end_charge_time="end_time",
        pull_out_time="end_time",
        start_soc=units.percentage.encode("start_soc"),
        end_soc=units.percentage.encode("end_soc"),
        charged_energy=units.kilowatt_hours.encode("energy_charged"),
        session_status=label(
            "session_status", {name: code for code, name in SESSION_STATUSES.items()}
        ),
        stop_reason=label("stop_reason", STOP_REASONS),
    )


CONVERSIONS = {
    "telemetry": as_telemetry,
    "risk_events": as_risk_events,
    "charge_sessions": as_charge_sessions,
}


def convert_logs(lines: DataFrame, charge_events: DataFrame, data_dir: str) -> None:
    """Convert ``lines`` and overwrite their ``dt`` partitions in the three input tables. Requires complete arrival days."""
    for table, convert in CONVERSIONS.items():
        df = (
            with_charger(convert(lines), charge_events)
            if table == "telemetry"
            else convert(lines)
        )
        writer = df.hint("rebalance", "dt").write.option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.parquet(
            f"{data_dir}/{table}.parquet", mode="overwrite", partitionBy="dt"
        )
