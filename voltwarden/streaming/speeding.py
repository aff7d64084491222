"""Detect sustained speeding episodes, including when late samples extend or merge them.

A session window would be finalized at the watermark. Instead, the few samples above the speed limit are stored in
daily partitions, and each micro-batch recomputes the episodes around the affected days.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, sequence
from pyspark.sql.streaming import DataStreamWriter

from voltwarden.analyses.trips import RiskThresholds
from voltwarden.days import DayRange, expand_days
from voltwarden.facts.samples import SAMPLE_KEY
from voltwarden.functions.aggregates import TwoPhaseAggregates
from voltwarden.functions.columns import alias_columns, all_not_null
from voltwarden.functions.times import seconds_between, utc_day
from voltwarden.operators.sequences import sessionize, within_seconds
from voltwarden.plans.merging import merge_into
from voltwarden.session import materialize
from voltwarden.sources.warehouse import Table, TableSpec, Warehouse

READS = ("receive_time", "vin", "collect_time", "speed")

SPEEDING_SAMPLES = TableSpec(
    "speeding_samples",
    "The greatest speed reported for each vehicle and instant, where it is above the limit.",
    "vin string, collect_time timestamp, speed double, collect_date date",
    day="collect_date",
    key=SAMPLE_KEY,
    version=("speed",),
)

SPEEDING_EPISODES = TableSpec(
    "speeding_episodes",
    "Stretches of sustained speeding, kept under the day they began.",
    "vin string, start_time timestamp, end_time timestamp, sample_cnt bigint, max_speed double",
    internal="start_date date",
    day="start_date",
)

OVERNIGHT_SPANS = TableSpec(
    "speeding_spans",
    "The first and last day of the episodes that cross a midnight, under every day that they cover.",
    "first_day date, last_day date, covered_day date",
    day="covered_day",
    key=("covered_day", "first_day"),
    version=("last_day",),
)

TABLES = (SPEEDING_SAMPLES, OVERNIGHT_SPANS, SPEEDING_EPISODES)

# Allow a large enough gap that one missing sample does not split an episode.
EPISODE_LIMITS = RiskThresholds(max_gap_seconds=60)


def detect_episodes(speeding_df: DataFrame, limits: RiskThresholds) -> DataFrame:
    """Sessionize each vehicle's deduplicated speeding samples and return episodes that meet the minimum duration."""
    sessions_df = sessionize(
        speeding_df,
        ["vin"],
        "collect_time",
        continues=within_seconds("collect_time", limits.max_gap_seconds),
        totals=TwoPhaseAggregates(maxes={"max_speed": "speed"}),
    )
    start = "first.collect_time"
    end = "last.collect_time"
    return sessions_df.filter(
        seconds_between(start, end) >= limits.speeding_seconds
    ).select(
        "vin",
        "max_speed",
        *alias_columns(
            start_time=start,
            end_time=end,
            sample_cnt="row_cnt",
            start_date=utc_day(start),
        ),
    )


def add_batch(
    warehouse: Warehouse, telemetry: DataFrame, limits: RiskThresholds = EPISODE_LIMITS
) -> None:
    """Upsert a batch's speeding samples and recompute every episode they could affect."""
    samples_table = warehouse[SPEEDING_SAMPLES]
    spans_table = warehouse[OVERNIGHT_SPANS]
    speeding_df = (
        telemetry.filter(
            all_not_null(*SAMPLE_KEY) & (col("speed") > limits.speed_limit)
        )
        .groupBy(*SAMPLE_KEY)
        .agg(F.max("speed").alias("speed"))
        .withColumn("collect_date", utc_day("collect_time"))
    )
    if affected_days := merge_into(samples_table, speeding_df):
        start_days, sample_days = _get_days_to_recompute(spans_table, affected_days)
        episodes_df = materialize(
            detect_episodes(samples_table.read(sample_days), limits)
        )
        merge_into(spans_table, _explode_overnight_spans(episodes_df))
        warehouse[SPEEDING_EPISODES].replace_days(episodes_df, start_days)


def _explode_overnight_spans(episodes_df: DataFrame) -> DataFrame:
    spans = episodes_df.groupBy(col("start_date").alias("first_day")).agg(
        F.max(utc_day("end_time")).alias("last_day")
    )
    return spans.filter("last_day > first_day").withColumn(
        "covered_day", explode(sequence("first_day", "last_day"))
    )


def _get_days_to_recompute(
    spans_table: Table, affected_days: set[date]
) -> tuple[set[date], set[date]]:
    """Return the possible start days of affected episodes, and the sample days needed to recompute those partitions."""
    padded_days = expand_days(affected_days, before=1, after=1)
    spans = [
        DayRange(*row)
        for row in spans_table.read(padded_days)
        .groupBy("first_day")
        .agg(F.max("last_day"))
        .collect()
    ]
    start_days = padded_days | {
        span.first for span in spans if not padded_days.isdisjoint(span)
    }
    covered_days = {day for span in spans if span.first in start_days for day in span}
    return start_days, expand_days(start_days, before=1, after=1) | covered_days


def track_speeding(
    telemetry: DataFrame, warehouse: Warehouse, limits: RiskThresholds = EPISODE_LIMITS
) -> DataStreamWriter:
    """Update speeding episodes on every telemetry micro-batch. All ``TABLES`` must exist in the warehouse."""
    return telemetry.select(*READS).writeStream.foreachBatch(
        lambda df, _: add_batch(warehouse, df, limits)
    )
