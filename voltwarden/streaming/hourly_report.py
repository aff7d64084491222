"""Hourly fleet metrics that remain exact with arbitrarily late data.

A windowed aggregation would have to drop late messages or keep unbounded state. Instead, each micro-batch is merged
into persisted partial aggregates per vehicle and hour, and only the affected hours are re-aggregated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, count, lit
from pyspark.sql.streaming import DataStreamWriter

from voltwarden.facts.alarms import SEVERE_LEVEL
from voltwarden.facts.battery import reported_max_temp, has_thermal_risk
from voltwarden.facts.driving import STATUS_POWERED_ON
from voltwarden.functions.aggregates import TwoPhaseAggregates
from voltwarden.functions.columns import to_flag, alias_columns, fill_null, all_not_null
from voltwarden.functions.times import hour_start, utc_day, utc_hour
from voltwarden.operators.combine import union_by_name
from voltwarden.session import materialize
from voltwarden.sources.warehouse import TableSpec, Warehouse
from voltwarden.streaming.receipts import (
    deduplicate_batch,
    for_each_batch,
    build_dedup_state_spec,
)

INPUT_COLUMNS = (
    "msg_id",
    "receive_time",
    "vin",
    "collect_time",
    "vehicle_status",
    "fault_codes",
    "alarm_level",
    "max_temp_value",
    "min_temp_value",
)

VEHICLE_HOURS = TableSpec(
    "vehicle_hours",
    "Subtotals per vehicle and hour, stamped with the last batch that was folded into their hour.",
    """hour_start timestamp, vin string, message_cnt bigint, alarm_cnt bigint, level_3_alarm_cnt bigint,
    thermal_risk_cnt bigint, max_temp double, is_active int, batch string, stat_date date, stat_hour int""",
    day="stat_date",
    subpartition="stat_hour",
)

HOURLY_REPORT = TableSpec(
    "hourly_report",
    "Messages, vehicles, alarms and battery heat across the fleet, per hour of collection.",
    """hour_start timestamp, message_cnt bigint, vehicle_cnt bigint, active_vehicle_cnt bigint, alarm_cnt bigint,
    level_3_alarm_cnt bigint, thermal_risk_cnt bigint, max_temp double""",
    internal="stat_date date",
    day="stat_date",
)

HOURLY_DEDUP_STATE = build_dedup_state_spec(HOURLY_REPORT)
TABLES = (HOURLY_DEDUP_STATE, VEHICLE_HOURS, HOURLY_REPORT)

_METRICS = TwoPhaseAggregates(
    sums={
        name: name
        for name in (
            "message_cnt",
            "alarm_cnt",
            "level_3_alarm_cnt",
            "thermal_risk_cnt",
        )
    },
    maxes={name: name for name in ("max_temp", "is_active")},
)


def compute_message_metrics(telemetry: DataFrame) -> DataFrame:
    """Compute each message's contribution to the hourly metrics."""
    alarm_count = fill_null(array_size("fault_codes"), 0)
    return telemetry.filter(all_not_null("vin", "collect_time")).select(
        "msg_id",
        "receive_time",
        "vin",
        *alias_columns(
            hour_start=hour_start("collect_time"),
            stat_date=utc_day("collect_time"),
            stat_hour=utc_hour("collect_time"),
            message_cnt=lit(1),
            alarm_cnt=alarm_count,
            level_3_alarm_cnt=alarm_count * to_flag(col("alarm_level") == SEVERE_LEVEL),
            thermal_risk_cnt=to_flag(has_thermal_risk()),
            max_temp=reported_max_temp(),
            is_active=to_flag(col("vehicle_status") == STATUS_POWERED_ON),
        ),
    )


def process_batch(warehouse: Warehouse, metrics_df: DataFrame, batch: str) -> None:
    """Merge a batch from ``compute_message_metrics`` into the subtotals and refresh the affected report hours."""
    subtotals_table = warehouse[VEHICLE_HOURS]
    report_table = warehouse[HOURLY_REPORT]
    group_keys = ["stat_date", "stat_hour", "hour_start", "vin"]
    delta_df = (
        deduplicate_batch(warehouse[HOURLY_DEDUP_STATE], metrics_df, batch)
        .groupBy(*group_keys)
        .agg(*_METRICS.of_rows())
    )
    subtotals_table.repair()
    existing_df = subtotals_table.read_partitions(
        subtotals_table.partitions_of(delta_df)
    )
    # Skip hours tagged with this batch ID: the batch was already applied to them before a restart.
    pending_df = delta_df.join(
        existing_df.filter(col("batch") == batch), group_keys, "left_anti"
    )
    merged_df = materialize(
        union_by_name(existing_df, pending_df)
        .groupBy(*group_keys)
        .agg(*_METRICS.of_pieces())
    )
    subtotals_table.replace_partitions(merged_df.withColumn("batch", lit(batch)))

    vehicle_counts = alias_columns(
        vehicle_cnt=count("*"), active_vehicle_cnt=F.sum("is_active")
    )
    hourly_df = merged_df.groupBy("stat_date", "hour_start").agg(
        *_METRICS.of_pieces(), *vehicle_counts
    )
    report_table.repair()
    unchanged_df = report_table.read_partitions(
        report_table.partitions_of(merged_df)
    ).join(hourly_df, "hour_start", "left_anti")
    report_table.replace_partitions(union_by_name(unchanged_df, hourly_df))


def report_hourly(telemetry: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Refresh the hourly report on every telemetry micro-batch. All ``TABLES`` must exist in the warehouse."""
    return for_each_batch(
        compute_message_metrics(telemetry),
        lambda df, batch: process_batch(warehouse, df, batch),
    )
