"""Entry points that run load plans end to end on a folder of raw inputs, using a scratch warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from voltwarden.days import DayRange
from voltwarden.plans import nightly, restatement, retention
from voltwarden.sources.inputs import DATED_INPUTS, RawInputs
from voltwarden.sources.warehouse import Warehouse


def nightly_warehouse_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a backfill and one nightly load, and return the row count of every warehouse table.

    To simulate recovery from an outage, the nightly load stops after the fact tables and is then resumed.
    """
    raw = RawInputs(spark, data_dir)
    warehouse = nightly.create_tables(Warehouse.scratch(spark))
    full_range = DayRange.of(raw.arrival_range(*DATED_INPUTS))
    *backfill_ranges, nightly_range = full_range.split_at(
        (raw.arrival_range("telemetry") or full_range).last
    )
    for days in backfill_ranges:
        nightly.run_nightly(warehouse, raw, days)
    nightly.run_nightly(warehouse, raw, nightly_range, stop_after="DWD")
    nightly.run_nightly(warehouse, raw, nightly_range)
    return nightly.count_table_rows(warehouse)


def restate_late_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published and restated sample counts and mileage for vehicle-days with late-arriving telemetry."""
    telemetry = RawInputs(spark, data_dir)["telemetry"]
    warehouse = Warehouse.scratch(
        spark, restatement.ODOMETER_SAMPLES, restatement.PUBLISHED_MILEAGE
    )
    restatement.publish_on_time(warehouse, telemetry)
    restatement.restate_late(warehouse, telemetry)
    return restatement.get_restated_days(warehouse)


def archive_cold_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive telemetry more than a year older than the latest arrival, and return each day's storage tier."""
    raw = RawInputs(spark, data_dir)
    warehouse = Warehouse.scratch(
        spark, retention.HOT_TELEMETRY, retention.COLD_TELEMETRY
    )
    hot_table = warehouse[retention.HOT_TELEMETRY]
    archive_table = warehouse[retention.COLD_TELEMETRY]
    retention.store_telemetry(hot_table, raw["telemetry"])
    if arrival_range := raw.arrival_range("telemetry"):
        retention.archive_old_days(hot_table, archive_table, today=arrival_range.last)
    return retention.summarize_storage_tiers(hot_table, archive_table)
