"""Retain the last year of raw telemetry in hot storage, and archive older partitions."""

from __future__ import annotations

from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, count, count_distinct, lit

from voltwarden.days import Days, collect_distinct_days
from voltwarden.functions.columns import alias_columns
from voltwarden.functions.times import utc_day
from voltwarden.operators.combine import union_by_name
from voltwarden.sources.inputs import SCHEMAS
from voltwarden.sources.warehouse import ZSTD_ORC, Table, TableSpec

HOT_TELEMETRY = TableSpec(
    "telemetry_hot",
    "Every telemetry row of the recent past, repeats included.",
    f"{SCHEMAS['telemetry']}, event_date date",
    day="event_date",
)

COLD_TELEMETRY = replace(
    HOT_TELEMETRY,
    name="telemetry_archive",
    purpose="Telemetry that is past retention, compressed for size rather than speed.",
    storage=ZSTD_ORC,
)

RETENTION_DAYS = 365


def store_telemetry(hot_table: Table, telemetry: DataFrame) -> None:
    """Upsert telemetry partitioned by collection date, falling back to the arrival date if ``collect_time`` is null."""
    _upsert_messages(
        hot_table,
        telemetry.withColumn("event_date", coalesce(utc_day("collect_time"), "dt")),
    )


def archive_old_days(
    hot_table: Table,
    archive_table: Table,
    today: date,
    retention_days: int = RETENTION_DAYS,
) -> Days:
    """Archive the partitions dated more than ``retention_days`` before ``today``, and return their days.

    A partition is dropped from the hot table only after all of its messages are verified to exist in the archive.
    """
    expired_days = {
        day for day in hot_table.days() if day < today - timedelta(days=retention_days)
    }
    if expired_days:
        _upsert_messages(archive_table, hot_table.read(expired_days))
        archived_ids = archive_table.read(expired_days).select("msg_id").distinct()
        if (
            not hot_table.read(expired_days)
            .join(archived_ids, "msg_id", "left_anti")
            .isEmpty()
        ):
            raise RuntimeError(
                f"{archive_table.name} lacks messages that were just written to it; {hot_table.name} is unchanged."
            )
        hot_table.drop_days(expired_days)
    return expired_days


def summarize_storage_tiers(hot_table: Table, archive_table: Table) -> DataFrame:
    """Return row and distinct vehicle counts per event date and storage tier."""
    tiered_df = union_by_name(
        hot_table.read().withColumn("tier", lit("HOT")),
        archive_table.read().withColumn("tier", lit("COLD")),
    )
    return tiered_df.groupBy("event_date", "tier").agg(
        *alias_columns(row_cnt=count("*"), vehicle_cnt=count_distinct("vin"))
    )


def _upsert_messages(table: Table, df: DataFrame) -> None:
    """Upsert rows into their date partitions by ``msg_id``.

    All duplicates of a message are always in the same batch, so they replace any stored copies.
    """
    table.repair()
    if table.days():
        overlapping_days = table.days() & collect_distinct_days(df, "event_date")
        retained_df = table.read(overlapping_days).join(
            df.select("msg_id").distinct(), "msg_id", "left_anti"
        )
        df = df.unionByName(retained_df)
    table.replace_partitions(df)
