"""Nightly run for deployments that receive log folders, CDC envelopes and snapshots instead of flat tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from voltwarden.days import DayRange
from voltwarden.facts.charging import MONITOR
from voltwarden.functions.columns import alias_columns
from voltwarden.plans import nightly
from voltwarden.plans.journal import Journal
from voltwarden.reports.daily_report import DAILY_REPORT
from voltwarden.sources.raw_layer import RawLayer
from voltwarden.sources.warehouse import Warehouse
from voltwarden.summaries.driving import SAFETY_DAILY


def create_tables(warehouse: Warehouse) -> Warehouse:
    """Create the nightly run's tables, plus the wide safety table with one row per vehicle and day."""
    return nightly.create_tables(warehouse).create(SAFETY_DAILY)


def run_from_raw_layer(
    warehouse: Warehouse, raw_layer: RawLayer, days: DayRange | date | None = None
) -> None:
    """Ingest the folders for ``days`` (default: yesterday) into the raw layer, then run the full nightly load from it.

    Malformed lines and missing folders are skipped. Interruptions, restarts and reruns behave as in the nightly run.
    """
    days = Journal(warehouse).begin(DayRange.of(days))
    raw_layer.take_in(days)
    nightly.run_nightly(warehouse, raw_layer.inputs(), days)


def report_with_row_counts(warehouse: Warehouse) -> DataFrame:
    """Return the stored report with daily counts of the underlying vehicle-days, battery alarms and charging samples."""
    vehicle_aggs = alias_columns(
        vehicle_day_cnt=count("*"), vehicle_battery_alarm_cnt=F.sum("battery_alarm_cnt")
    )
    vehicle_counts = (
        warehouse[SAFETY_DAILY].read().groupBy("stat_date").agg(*vehicle_aggs)
    )
    samples_by_day = (
        warehouse[MONITOR].read().groupBy(col("collect_date").alias("stat_date"))
    )
    return (
        warehouse[DAILY_REPORT]
        .published()
        .drop("report_generate_time")
        .join(vehicle_counts, "stat_date", "left")
        .join(
            samples_by_day.agg(count("*").alias("charge_sample_cnt")),
            "stat_date",
            "left",
        )
        .fillna(
            0, ["vehicle_day_cnt", "vehicle_battery_alarm_cnt", "charge_sample_cnt"]
        )
    )
