"""Emit one alert each time a battery enters thermal risk, rather than one for every at-risk reading."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, timestamp_seconds, when
from pyspark.sql.streaming import DataStreamWriter

from voltwarden.facts.battery import (
    RISKY_TEMP,
    reported_max_temp,
    reported_temp_spread,
    has_thermal_risk,
)
from voltwarden.functions.columns import alias_columns, fill_null, all_not_null
from voltwarden.functions.times import EARLIEST_SECOND, utc_day
from voltwarden.operators.combine import align, union_by_name
from voltwarden.operators.sequences import find_consecutive_pairs
from voltwarden.operators.versions import latest
from voltwarden.session import materialize
from voltwarden.sources.warehouse import TableSpec, Warehouse
from voltwarden.streaming.receipts import (
    deduplicate_batch,
    for_each_batch,
    build_dedup_state_spec,
    compute_shard,
)

READS = (
    "msg_id",
    "receive_time",
    "vin",
    "collect_time",
    "max_temp_value",
    "min_temp_value",
)

THERMAL_ALERTS = TableSpec(
    "thermal_alerts",
    "The log of thermal alerts, which only ever grows.",
    """msg_id string, vin string, collect_time timestamp, receive_time timestamp, max_temp double,
    temp_diff double, reason string""",
    internal="receive_date date",
    day="receive_date",
)

THERMAL_STATE = TableSpec(
    "thermal_state",
    "The batteries at risk. A row stamped with a batch was flipped by it, which tells a replay the state before.",
    "vin string, is_risky boolean, batch string, shard int",
    subpartition="shard",
)

THERMAL_DEDUP_STATE = build_dedup_state_spec(THERMAL_ALERTS)
TABLES = (THERMAL_DEDUP_STATE, THERMAL_STATE, THERMAL_ALERTS)

ARRIVAL_ORDER = ["receive_time", "msg_id"]


def extract_thermal_readings(telemetry: DataFrame) -> DataFrame:
    """Extract battery temperature readings and their thermal risk flag from telemetry."""
    return telemetry.filter(all_not_null("vin", "max_temp_value")).select(
        "msg_id",
        "vin",
        "collect_time",
        "receive_time",
        *alias_columns(
            max_temp=reported_max_temp(),
            temp_diff=reported_temp_spread(),
            is_risky=has_thermal_risk(),
        ),
    )


def _enters_risk(before: Column, reading: Column) -> Column:
    return (
        reading["is_new"] & reading["is_risky"] & ~fill_null(before["is_risky"], False)
    )


def add_batch(warehouse: Warehouse, readings: DataFrame, batch: str) -> None:
    """Append alerts for a batch from ``extract_thermal_readings`` and update each battery's risk state."""
    state_table = warehouse[THERMAL_STATE]
    alerts_table = warehouse[THERMAL_ALERTS]
    new_df = deduplicate_batch(
        warehouse[THERMAL_DEDUP_STATE], readings, batch
    ).withColumn("shard", compute_shard("vin"))
    state_table.repair()
    state_df = state_table.read_partitions(state_table.partitions_of(new_df))
    prior_risk_df = state_df.filter(
        col("is_risky") != col("batch").eqNullSafe(batch)
    ).select("shard", "vin")

    min_timestamp = timestamp_seconds(lit(EARLIEST_SECOND))
    initial_state_df = prior_risk_df.select(
        "vin", *alias_columns(receive_time=min_timestamp, is_risky=lit(True))
    )
    timeline_df = union_by_name(
        initial_state_df, new_df.withColumn("is_new", lit(True))
    )
    alerts_df = find_consecutive_pairs(
        timeline_df, ["vin"], ARRIVAL_ORDER, _enters_risk
    ).select("vin", "row.*")
    reason = when(col("max_temp") > RISKY_TEMP, "OVER_TEMP").otherwise("TEMP_SPREAD")
    alerts_df = materialize(
        alerts_df.select(
            "*", *alias_columns(reason=reason, receive_date=utc_day("receive_time"))
        )
    )
    alerts_table.repair()
    partitions = alerts_table.partitions_of(alerts_df)
    alerts_table.add(
        materialize(
            alerts_df.join(
                alerts_table.read_partitions(partitions), "msg_id", "left_anti"
            )
        ),
        partitions,
    )

    latest_df = latest(new_df, ["vin"], ARRIVAL_ORDER).select(
        "shard", "vin", "is_risky"
    )
    risk_changed = col("is_risky") != fill_null("was_risky", False)
    next_state_df = align(
        ["shard", "vin"], prior_risk_df.withColumn("was_risky", lit(True)), latest_df
    ).select(
        "shard",
        "vin",
        *alias_columns(
            batch=when(risk_changed, batch), is_risky=coalesce("is_risky", "was_risky")
        ),
    )
    next_state_df = materialize(next_state_df.filter("is_risky OR batch IS NOT NULL"))
    state_table.replace_partitions(
        next_state_df.join(
            next_state_df.filter(all_not_null("batch")).select("shard").distinct(),
            "shard",
            "left_semi",
        )
    )


def watch_batteries(telemetry: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Emit thermal alerts from a telemetry stream in arrival order. All ``TABLES`` must exist in the warehouse."""
    return for_each_batch(
        extract_thermal_readings(telemetry),
        lambda df, batch: add_batch(warehouse, df, batch),
    )
