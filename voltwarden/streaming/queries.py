"""Entry points that replay a raw table through a streaming job, including a restart, and return its output."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import unix_seconds

from voltwarden.session import new_scratch_path
from voltwarden.sources.inputs import RawInputs
from voltwarden.sources.warehouse import Warehouse
from voltwarden.streaming import (
    hourly_report,
    ingest,
    speeding,
    thermal_alerts,
    workorders,
)
from voltwarden.streaming.replay import StreamJob, replay


def _replay_telemetry(
    spark: SparkSession, data_dir: str, job: StreamJob, columns: Sequence[str] = ("*",)
) -> None:
    replay(
        RawInputs(spark, data_dir)["telemetry"].select(*columns),
        unix_seconds("receive_time"),
        job,
    )


def stream_land_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each raw log line exactly once, partitioned by topic, date and hour."""
    path = new_scratch_path(spark)
    lines = RawInputs(spark, data_dir)["log_lines"]
    replay(lines, unix_seconds("arrival_time"), partial(ingest.land_logs, path=path))
    return ingest.read_landed_logs(spark, path).drop("arrival_time")


def stream_route_cdc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route the shared CDC stream to one log per source table, writing each change exactly once."""
    path = new_scratch_path(spark)
    replay(
        RawInputs(spark, data_dir)["change_log"],
        "log_id",
        partial(ingest.route_changes, path=path),
    )
    return ingest.read_routed_changes(spark, path).drop("dt")


def stream_dedup_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the telemetry stream by message ID."""
    warehouse = Warehouse.scratch(spark, ingest.UNIQUE_TELEMETRY)
    _replay_telemetry(
        spark, data_dir, partial(ingest.land_unique_telemetry, warehouse=warehouse)
    )
    return (
        warehouse[ingest.UNIQUE_TELEMETRY]
        .read()
        .select(
            "msg_id", "vin", "collect_time", "receive_time", "speed", "odometer", "soc"
        )
    )


def stream_workorder_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert work orders from each CDC micro-batch and return their current state."""
    warehouse = Warehouse.scratch(spark, *workorders.TABLES)
    changes = RawInputs(spark, data_dir)["change_log"]
    replay(changes, "log_id", partial(workorders.track_workorders, warehouse=warehouse))
    return warehouse[workorders.LIVE_WORKORDERS].published()


def stream_hourly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute hourly fleet safety metrics from telemetry, including late messages."""
    warehouse = Warehouse.scratch(spark, *hourly_report.TABLES)
    job = partial(hourly_report.report_hourly, warehouse=warehouse)
    _replay_telemetry(spark, data_dir, job, hourly_report.INPUT_COLUMNS)
    return warehouse[hourly_report.HOURLY_REPORT].published()


def stream_speeding_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect sustained speeding episodes, extending and merging them as late telemetry arrives."""
    warehouse = Warehouse.scratch(spark, *speeding.TABLES)
    job = partial(speeding.track_speeding, warehouse=warehouse)
    _replay_telemetry(spark, data_dir, job, speeding.READS)
    return warehouse[speeding.SPEEDING_EPISODES].published()


def stream_thermal_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert each time a battery enters thermal risk, processing messages in arrival order."""
    warehouse = Warehouse.scratch(spark, *thermal_alerts.TABLES)
    job = partial(thermal_alerts.watch_batteries, warehouse=warehouse)
    _replay_telemetry(spark, data_dir, job, thermal_alerts.READS)
    return warehouse[thermal_alerts.THERMAL_ALERTS].published()
