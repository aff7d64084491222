"""Operators on half-open time intervals, ``[start, end)``. A null end means the interval is unbounded."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    collect_list,
    date_from_unix_date,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    sequence,
    struct,
    timestamp_micros,
    timestamp_seconds,
    unix_date,
    unix_micros,
    when,
)

from voltwarden.functions.aggregates import total
from voltwarden.functions.columns import alias_columns, fill_null, all_not_null
from voltwarden.functions.times import DAY, HOUR, MICROS, micros_between, time_bucket
from voltwarden.operators.combine import union_by_name
from voltwarden.operators.sequences import SLOT_SECONDS, running_total
from voltwarden.operators.skew import salted_join, force_shuffle_join


def _filter_valid_intervals(
    intervals: DataFrame, key: str, start_col: str, end_col: str
) -> DataFrame:
    """Keep intervals with a non-null key and start, and either a positive duration or no end."""
    return intervals.filter(
        all_not_null(key, start_col) & fill_null(col(end_col) > col(start_col), True)
    )


def _split_by_slot(
    intervals: DataFrame, start_col: str, end_col: str, slot_seconds: int
) -> DataFrame:
    """Explode each finite interval into one row per overlapping ``_slot``, clipped to the slot's bounds."""
    inclusive_end = timestamp_micros(unix_micros(end_col) - 1)
    slots = sequence(
        time_bucket(start_col, slot_seconds), time_bucket(inclusive_end, slot_seconds)
    )
    slot_start = col("_slot") * slot_seconds
    return intervals.withColumn("_slot", explode(slots)).withColumns(
        {
            start_col: greatest(start_col, timestamp_seconds(slot_start)),
            end_col: least(end_col, timestamp_seconds(slot_start + slot_seconds)),
        }
    )


def split_by_day(
    intervals: DataFrame, start_col: str, end_col: str, date_col: str
) -> DataFrame:
    """Split finite intervals at UTC midnight and add each segment's date as ``date_col``."""
    segments = _split_by_slot(intervals, start_col, end_col, DAY)
    return segments.withColumn(
        date_col, date_from_unix_date(col("_slot").cast("int"))
    ).drop("_slot")


def compute_occupancy(
    intervals: DataFrame, key: str, start_col: str, end_col: str
) -> DataFrame:
    """Return each key's periods (``since``, ``until``) with a constant number of concurrent intervals (``level``).

    Uses a sweep line. Simultaneous starts and ends are netted first, so adjacent periods always differ in level.
    """
    boundary_events = array(
        struct(*alias_columns(since=start_col, _change=lit(1))),
        struct(*alias_columns(since=end_col, _change=lit(-1))),
    )
    deltas = (
        _filter_valid_intervals(intervals, key, start_col, end_col)
        .select(key, inline(boundary_events))
        .filter(all_not_null("since"))
        .groupBy(key, "since")
        .agg(F.sum("_change").alias("_change"))
        .filter("_change <> 0")
    )
    levels = running_total(deltas, [key], "since", "_change")
    return levels.select(
        key, "since", *alias_columns(until="next_time", level="running_total")
    )


def compute_peak_hour_load(
    intervals: DataFrame,
    key: str,
    start_col: str,
    end_col: str,
    days: DataFrame,
    date_col: str,
) -> DataFrame:
    """Return the total interval time (``busy_seconds``) in the busiest clock hour of each key and day in ``days``.

    Hourly load can change only in an hour where an interval starts or ends, or in the following hour. Only those
    hours and the first hour of each day are evaluated, so the cost is independent of interval length.
    """

    def build_boundary_events(time_col: str, sign: int) -> list[Column]:
        hour = time_bucket(time_col, HOUR)
        offset_micros = unix_micros(time_col) - hour * (HOUR * MICROS)
        return [
            struct(
                *alias_columns(
                    _hour=hour, _change=lit(sign), _idle=sign * offset_micros
                )
            ),
            struct(
                *alias_columns(
                    _hour=hour + 1, _change=lit(0), _idle=lit(0).cast("bigint")
                )
            ),
        ]

    boundary_events = intervals.filter(col(end_col) > col(start_col)).select(
        key,
        inline(
            array(
                *build_boundary_events(start_col, 1),
                *build_boundary_events(end_col, -1),
            )
        ),
    )
    day_starts = days.select(
        key,
        *alias_columns(_hour=unix_date(date_col).cast("bigint") * 24, _asked=lit(True)),
    )
    hourly_deltas = (
        union_by_name(boundary_events, day_starts)
        .filter(all_not_null(key))
        .groupBy(key, "_hour")
        .agg(
            *alias_columns(
                _change=total("_change"), _idle=total("_idle"), _asked=F.max("_asked")
            )
        )
    )
    active_at_hour_end = F.sum("_change").over(Window.partitionBy(key).orderBy("_hour"))
    return (
        hourly_deltas.withColumn(
            "_busy", (active_at_hour_end * (HOUR * MICROS) - col("_idle")) / MICROS
        )
        .groupBy(
            key,
            date_from_unix_date(floor(col("_hour") / 24).cast("int")).alias(date_col),
        )
        .agg(*alias_columns(busy_seconds=F.max("_busy"), _asked=F.max("_asked")))
        .filter("_asked")
        .drop("_asked")
    )


def join_covering_interval(
    points: DataFrame,
    intervals: DataFrame,
    key: str,
    time_col: str,
    start_col: str,
    end_col: str,
    rank_by: Sequence[str],
    point_times: DataFrame | None = None,
) -> DataFrame:
    """Add ``covering`` to each point: the greatest ``rank_by`` struct among its key's intervals that contain it.

    To avoid a per-key cross join, intervals are clipped to the part of each day in which the key has points, then
    split into slots. Of the intervals that span a whole period or slot, only the highest ranked is kept. Each point
    is compared with that one and the few that start or end in its own slot.

    ``point_times`` may be any table that is cheaper to scan and includes the key and time of every point.
    """
    slot_start = time_bucket(time_col, SLOT_SECONDS) * SLOT_SECONDS
    period_start = timestamp_seconds(F.min(slot_start))
    period_end = timestamp_seconds(F.max(slot_start) + SLOT_SECONDS)
    active_periods = (
        (points if point_times is None else point_times)
        .groupBy(key, time_bucket(time_col, DAY))
        .agg(
            struct(*alias_columns(_opens=period_start, _closes=period_end)).alias(
                "_period"
            )
        )
        .groupBy(key)
        .agg(collect_list("_period").alias("_periods"))
    )

    def overlaps(period: Column) -> Column:
        return (col(start_col) < period["_closes"]) & fill_null(
            period["_opens"] < col(end_col), True
        )

    daily_candidates = (
        salted_join(
            _filter_valid_intervals(intervals, key, start_col, end_col),
            active_periods,
            [key],
            "inner",
        )
        .select("*", inline(F.filter("_periods", overlaps)))
        .groupBy(
            *alias_columns(
                _from=greatest(start_col, "_opens"), _to=least(end_col, "_closes")
            ),
            key,
        )
        .agg(F.max(struct(*rank_by)).alias("_rank"))
    )
    spans_full_slot = micros_between("_from", "_to") == SLOT_SECONDS * MICROS
    slot_candidates = (
        _split_by_slot(daily_candidates, "_from", "_to", SLOT_SECONDS)
        .groupBy("_slot", key)
        .agg(
            F.max(when(spans_full_slot, col("_rank"))).alias("_filling"),
            collect_list(when(~spans_full_slot, struct("_rank", "_from", "_to"))).alias(
                "_partial"
            ),
        )
    )

    matching_partials = F.filter(
        "_partial",
        lambda span: (span["_from"] <= col(time_col)) & (col(time_col) < span["_to"]),
    )
    return (
        points.withColumn("_slot", time_bucket(time_col, SLOT_SECONDS))
        .join(force_shuffle_join(slot_candidates), ["_slot", key], "left")
        .select(
            *points.columns,
            greatest("_filling", array_max(matching_partials)["_rank"]).alias(
                "covering"
            ),
        )
    )


def join_within_time_window(
    points: DataFrame,
    time_col: str,
    anchors: DataFrame,
    anchor_time_col: str,
    key: str,
    seconds_before: int,
    seconds_after: int,
    how: str,
) -> DataFrame:
    """Range join points to anchors with the same key, from ``seconds_before`` to ``seconds_after`` around the anchor.

    Both bounds are inclusive. Slots are as wide as the range, so each anchor is compared with the points in two slots.
    """
    slot_seconds = seconds_before + seconds_after + 1
    range_start = timestamp_micros(
        unix_micros(anchor_time_col) - seconds_before * MICROS
    )
    slotted_anchors = anchors.withColumnRenamed(key, "_key").withColumn(
        "_slot",
        explode(
            array(
                time_bucket(range_start, slot_seconds),
                time_bucket(range_start, slot_seconds) + 1,
            )
        ),
    )
    join_condition = (
        (col(key) == col("_key"))
        & (time_bucket(time_col, slot_seconds) == col("_slot"))
        & micros_between(anchor_time_col, time_col).between(
            -seconds_before * MICROS, seconds_after * MICROS
        )
    )
    return points.join(slotted_anchors, join_condition, how).drop("_key", "_slot")
