"""Shared helpers for telemetry facts. A sample is the latest report for a VIN and collection time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import length

from voltwarden.functions.columns import ColumnOrName, alias_columns, all_not_null
from voltwarden.functions.times import utc_day
from voltwarden.operators.versions import latest

# The timestamp comes first because it sorts much faster than VINs, which share long prefixes.
SAMPLE_KEY = ("collect_time", "vin")
SAMPLE_VERSION_COLUMNS = ("receive_time", "msg_id")
SAMPLE_LINEAGE_SCHEMA = "receive_time timestamp, msg_id string, load_time timestamp"
VIN_LENGTH = 17


def filter_valid_vin_length(telemetry: DataFrame) -> DataFrame:
    """Keep only reports whose VIN has the standard length."""
    return telemetry.filter(length("vin") == VIN_LENGTH)


def deduplicate_reports(telemetry: DataFrame) -> DataFrame:
    """Keep the last received report per sample key and add ``collect_date``, for reuse across fact tables."""
    deduplicated_df = latest(
        telemetry.filter(all_not_null(*SAMPLE_KEY)), SAMPLE_KEY, SAMPLE_VERSION_COLUMNS
    )
    return deduplicated_df.withColumn("collect_date", utc_day("collect_time"))


def build_samples(
    telemetry: DataFrame, *passthrough_columns: str, **derived_columns: ColumnOrName
) -> DataFrame:
    """Return one row per vehicle and collection time, using the last received report.

    The result contains the requested columns plus the key and version columns, ``collect_date`` and the arrival date
    (``etl_date``). ``derived_columns`` are computed before deduplication to avoid shuffling large sensor arrays.
    Input with a ``collect_date`` column is assumed to come from ``deduplicate_reports`` and is not shuffled again.
    """
    columns = [
        *SAMPLE_KEY,
        *SAMPLE_VERSION_COLUMNS,
        *passthrough_columns,
        *alias_columns(etl_date="dt", **derived_columns),
    ]
    if "collect_date" in telemetry.columns:
        return telemetry.select(*columns, "collect_date")
    return deduplicate_reports(telemetry.select(*columns))
