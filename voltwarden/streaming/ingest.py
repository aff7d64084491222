"""Ingest feeds into partitioned storage with exactly-once semantics across restarts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from voltwarden.functions.times import TIMESTAMP_FORMAT, from_epoch_millis, utc_day
from voltwarden.sources.inputs import SCHEMAS
from voltwarden.sources.landing import (
    repartition_for_write,
    restore_empty_partition_value,
    with_arrival_partitions,
)
from voltwarden.sources.warehouse import TableSpec, Warehouse
from voltwarden.streaming.receipts import deduplicate_batch, for_each_batch

UNIQUE_TELEMETRY = TableSpec(
    "unique_telemetry",
    "Every telemetry message once and whole, by the day and hour of its arrival.",
    SCHEMAS["telemetry"],
    internal="batch string",
    day="dt",
    subpartition="hr",
)


def _build_partitioned_json_writer(
    df: DataFrame, path: str, partition_cols: tuple[str, ...]
) -> DataStreamWriter:
    writer = (
        repartition_for_write(df, *partition_cols)
        .writeStream.format("json")
        .partitionBy(*partition_cols)
    )
    return writer.options(
        path=path, compression="gzip", timestampFormat=TIMESTAMP_FORMAT
    )


def land_logs(lines: DataFrame, path: str) -> DataStreamWriter:
    """Write raw log lines as compressed JSON, partitioned by topic, arrival date and hour."""
    return _build_partitioned_json_writer(
        with_arrival_partitions(lines), path, ("topic", "dt", "hr")
    )


def read_landed_logs(spark: SparkSession, path: str) -> DataFrame:
    """Read the committed output of ``land_logs``, with the source columns plus ``dt`` and ``hr``."""
    logs_df = spark.read.schema(f"{SCHEMAS['log_lines']}, dt date, hr string").json(
        path
    )
    return logs_df.select(
        "log_id",
        restore_empty_partition_value("topic"),
        "dt",
        "hr",
        "line",
        "arrival_time",
    )


def route_changes(changes: DataFrame, path: str) -> DataStreamWriter:
    """Split the shared CDC feed into one append-only JSON log per source table, partitioned by change date."""
    dated_df = changes.withColumn("change_date", utc_day(from_epoch_millis("ts")))
    return _build_partitioned_json_writer(
        dated_df, path, ("source_table", "change_date")
    )


def read_routed_changes(spark: SparkSession, path: str) -> DataFrame:
    """Read the committed output of ``route_changes``, with the source columns plus ``change_date``."""
    changes_df = spark.read.schema(f"{SCHEMAS['change_log']}, change_date date").json(
        path
    )
    return changes_df.select(
        *(
            "log_id",
            "source_db",
            restore_empty_partition_value("source_table"),
            "change_type",
            "ts",
        ),
        "payload",
        "old_values",
        "dt",
        "change_date",
    )


def land_unique_telemetry(
    telemetry: DataFrame, warehouse: Warehouse
) -> DataStreamWriter:
    """Write deduplicated telemetry regardless of arrival order. The output table is also the deduplication state."""
    return for_each_batch(
        telemetry,
        lambda df, batch: deduplicate_batch(warehouse[UNIQUE_TELEMETRY], df, batch),
    )
