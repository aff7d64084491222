"""Publish daily metrics per vehicle, and restate them when late telemetry arrives."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from voltwarden.facts.driving import running_samples
from voltwarden.facts.samples import (
    SAMPLE_KEY,
    SAMPLE_VERSION_COLUMNS,
    filter_valid_vin_length,
)
from voltwarden.functions.columns import alias_columns, fill_null
from voltwarden.functions.times import utc_day
from voltwarden.operators.combine import align
from voltwarden.operators.sequences import sessionize
from voltwarden.plans.merging import merge_into
from voltwarden.sources.warehouse import TableSpec, Warehouse
from voltwarden.summaries.driving import VEHICLE_DAY_KEYS, driven_tenths

ODOMETER_SAMPLES = TableSpec(
    "odometer_samples",
    "The samples behind the published mileage.",
    """vin string, collect_time timestamp, receive_time timestamp, msg_id string, speed double, odometer double,
    collect_date date""",
    day="collect_date",
    key=SAMPLE_KEY,
    version=SAMPLE_VERSION_COLUMNS,
)

PUBLISHED_MILEAGE = TableSpec(
    "published_mileage",
    "Each vehicle's samples and kilometres of a day, as first published and as they stand now.",
    """vin string, stat_date date, published_cnt bigint, restated_cnt bigint, published_km double,
    restated_km double, last_arrival date""",
    day="stat_date",
)


def publish_on_time(warehouse: Warehouse, telemetry: DataFrame) -> None:
    """Merge the reports that arrived on or before their event date, and publish the metrics for those days."""
    _merge_and_publish(
        warehouse,
        telemetry.filter(col("dt") <= utc_day("collect_time")),
        publishing=True,
    )


def restate_late(warehouse: Warehouse, telemetry: DataFrame) -> None:
    """Merge the reports that arrived after their event date, and restate only the affected days."""
    _merge_and_publish(
        warehouse,
        telemetry.filter(col("dt") > utc_day("collect_time")),
        publishing=False,
    )


def get_restated_days(warehouse: Warehouse) -> DataFrame:
    """Return the vehicle-days that received late reports, with their published and restated metrics."""
    return warehouse[PUBLISHED_MILEAGE].published().filter("last_arrival > stat_date")


def _merge_and_publish(
    warehouse: Warehouse, reports: DataFrame, publishing: bool
) -> None:
    samples_table = warehouse[ODOMETER_SAMPLES]
    mileage_table = warehouse[PUBLISHED_MILEAGE]
    mileage_table.repair()
    days = merge_into(samples_table, running_samples(reports))

    current_metrics = sessionize(
        samples_table.read(days).withColumnRenamed("collect_date", "stat_date"),
        VEHICLE_DAY_KEYS,
        "collect_time",
        state=["speed", "odometer"],
        steps={"tenths": driven_tenths},
    ).select(
        *VEHICLE_DAY_KEYS,
        *alias_columns(restated_cnt="row_cnt", restated_km=col("tenths") / 10),
    )
    combined_df = align(
        VEHICLE_DAY_KEYS,
        current_metrics,
        mileage_table.read(days).drop("restated_cnt", "restated_km"),
        filter_valid_vin_length(reports).select(
            "vin", *alias_columns(stat_date=utc_day("collect_time"), last_arrival="dt")
        ),
    )
    # Published metrics are frozen once a vehicle-day has received a late report.
    is_initial_publication = lit(publishing) & (col("last_arrival") <= col("stat_date"))
    published_columns = {
        f"published_{metric}": when(
            is_initial_publication, col(f"restated_{metric}")
        ).otherwise(fill_null(f"published_{metric}", 0))
        for metric in ("cnt", "km")
    }
    mileage_table.replace_days(combined_df.withColumns(published_columns), days)
