"""Skew-resistant operators on time-ordered rows that never send all of a key's rows to one task.

A window partitioned only by vehicle would process a high-volume vehicle on a single core. These operators bucket
time into slots, process the slots in parallel, and combine only the slot boundaries per key.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    desc,
    greatest,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
    when,
)

from voltwarden.functions.aggregates import TwoPhaseAggregates, total
from voltwarden.functions.columns import ColumnOrName, alias_columns, fill_null
from voltwarden.functions.times import HOUR, MICROS, micros_between, time_bucket
from voltwarden.operators.skew import force_shuffle_join

SLOT_SECONDS = 600

# Fields is a row with values accessed by name. PairFunction takes two consecutive rows: (previous, current).
Fields = Mapping[str, Column] | Column
PairFunction = Callable[[Fields, Fields], Column]


def within_seconds(time_col: str, seconds: float) -> PairFunction:
    """Return a predicate that checks whether two consecutive rows are at most ``seconds`` apart."""
    return lambda previous, current: micros_between(
        previous[time_col], current[time_col]
    ) <= round(seconds * MICROS)


def _cumulative_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def sessionize(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    *,
    state: Sequence[str] = (),
    continues: PairFunction | None = None,
    totals: TwoPhaseAggregates = TwoPhaseAggregates(),
    steps: Mapping[str, PairFunction] | None = None,
    slot_seconds: int = SLOT_SECONDS,
) -> DataFrame:
    """Group each key's rows into sessions and return one summary row per session.

    ``time_col`` must be unique per key. A session extends while ``continues`` is true for consecutive rows; without
    that predicate each key is a single session. Pair functions can access ``time_col`` and the ``state`` columns.

    The result has the keys, ``first`` and ``last`` (structs of time and state), ``row_cnt``, the ``totals``, and
    each of ``steps`` summed over the session's consecutive row pairs (0 if there are none).
    """
    steps = steps or {}
    fields = [time_col, *state]

    def get_fields(prefix: str) -> Fields:
        return {name: col(prefix + name) for name in fields}

    def build_first_last_aggs(first: Fields, last: Fields) -> list[Column]:
        return [
            *(
                min_by(first[name], first[time_col]).alias(f"_first_{name}")
                for name in fields
            ),
            *(
                max_by(last[name], last[time_col]).alias(f"_last_{name}")
                for name in fields
            ),
        ]

    def assign_sessions(
        entries: DataFrame,
        window: WindowSpec,
        first: Fields,
        last: Fields,
        can_merge: Column,
    ) -> DataFrame:
        """Assign session IDs in ``window`` and evaluate ``steps`` from each entry's last row to the next one's first."""
        previous = get_fields("_before_")
        is_same_session = col("_joined")
        should_continue = (
            fill_null(continues(previous, first), False) if continues else lit(True)
        )
        session_id = (
            count_if(~is_same_session).over(_cumulative_window(window))
            if continues
            else lit(1)
        )
        step_values = {
            f"_{name}": when(is_same_session, step(previous, first))
            for name, step in steps.items()
        }
        return (
            entries.withColumns(
                {f"_before_{name}": lag(last[name]).over(window) for name in fields}
            )
            .withColumn(
                "_joined", can_merge & previous[time_col].isNotNull() & should_continue
            )
            .withColumns({"_run": session_id, **step_values})
        )

    current = get_fields("")
    first = get_fields("_first_")
    last = get_fields("_last_")
    slot_window = Window.partitionBy("_slot", *keys).orderBy(time_col)
    slotted = df.withColumn("_slot", time_bucket(time_col, slot_seconds))
    slotted = slotted.withColumn(
        "_ends_slot",
        lead(time_col).over(slot_window).isNull() if continues else lit(True),
    )
    segments = (
        assign_sessions(slotted, slot_window, current, current, lit(True))
        .groupBy("_slot", *keys, col("_run").alias("_piece"))
        .agg(
            *build_first_last_aggs(current, current),
            *alias_columns(row_cnt=count("*"), _ends_slot=F.max("_ends_slot")),
            *totals.of_rows(),
            *(total(f"_{name}").alias(name) for name in steps),
        )
    )

    # Only a slot's first and last segments can belong to a longer session. These (at most two per slot) share one
    # window partition per key, with a null _lane. Interior segments are complete and stay partitioned by slot.
    is_first_in_slot = col("_piece") == 1
    segments = segments.withColumn(
        "_lane", when(~is_first_in_slot & ~col("_ends_slot"), col("_slot"))
    )
    sessions = (
        assign_sessions(
            segments,
            Window.partitionBy(*keys, "_lane").orderBy("_slot", "_piece"),
            first,
            last,
            is_first_in_slot,
        )
        .groupBy(*keys, "_lane", "_run")
        .agg(
            *build_first_last_aggs(first, last),
            F.sum("row_cnt").alias("row_cnt"),
            *totals.of_pieces(),
            *((total(name) + total(f"_{name}")).alias(name) for name in steps),
        )
    )
    output_cols = [name for name in sessions.columns if not name.startswith("_")]
    return sessions.select(
        *output_cols,
        *alias_columns(
            first=struct(*alias_columns(**first)), last=struct(*alias_columns(**last))
        ),
    )


def find_consecutive_pairs(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    predicate: PairFunction,
    slot_seconds: int = SLOT_SECONDS,
) -> DataFrame:
    """Find pairs of consecutive rows that satisfy ``predicate``.

    ``order_by`` must start with a timestamp and be unique per key. The result has the keys and two structs of the
    other columns, ``before`` and ``row``. A key's first row is also evaluated, with a null ``before``.
    """
    previous, current = col("before"), col("row")
    sort_cols = [current[name] for name in order_by]
    values = struct(*(name for name in df.columns if name not in keys))
    slot_window = Window.partitionBy("_slot", *keys).orderBy(*sort_cols)
    pairs = df.select(
        *keys, *alias_columns(_slot=time_bucket(order_by[0], slot_seconds), row=values)
    ).withColumns(
        {
            "before": lag(current).over(slot_window),
            "_ends_slot": lead("_slot").over(slot_window).isNull(),
        }
    )
    is_slot_boundary = previous.isNull() | col("_ends_slot")
    merge_window = Window.partitionBy(*keys, "_lane").orderBy(*sort_cols)
    return (
        pairs.filter(is_slot_boundary | predicate(previous, current))
        .withColumn("_lane", when(~is_slot_boundary, col("_slot")))
        .select(
            *keys,
            coalesce(previous, lag(current).over(merge_window)).alias("before"),
            current,
        )
        .filter(predicate(previous, current))
    )


def running_total(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: ColumnOrName,
    slot_seconds: int = HOUR,
) -> DataFrame:
    """Add ``running_total``, the cumulative sum of ``value_col`` per key, and ``next_time``, the next row's time.

    Keys must not be null and ``time_col`` must be unique per key. ``df`` is read twice, so it should be cheap to compute.
    """
    slotted = df.withColumn("_slot", time_bucket(time_col, slot_seconds))
    slot_totals = slotted.groupBy("_slot", *keys).agg(
        *alias_columns(_sum=F.sum(value_col), _first=F.min(time_col))
    )
    key_window = Window.partitionBy(*keys).orderBy("_slot")
    slot_offsets = slot_totals.select(
        "_slot",
        *keys,
        (F.sum("_sum").over(_cumulative_window(key_window)) - col("_sum")).alias(
            "_carried"
        ),
        lead("_first").over(key_window).alias("_next"),
    )
    slot_window = Window.partitionBy("_slot", *keys).orderBy(time_col)
    return slotted.join(slot_offsets, ["_slot", *keys]).select(
        *df.columns,
        (
            col("_carried") + F.sum(value_col).over(_cumulative_window(slot_window))
        ).alias("running_total"),
        coalesce(lead(time_col).over(slot_window), "_next").alias("next_time"),
    )


def forward_fill(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
    slot_seconds: int = HOUR,
) -> DataFrame:
    """Set ``value_col`` to the key's latest non-null value as of each row's time, breaking ties by greatest value.

    Keys and times must not be null. ``df`` is read twice, so it should be cheap to compute.
    """
    slotted = df.withColumn("_slot", time_bucket(time_col, slot_seconds))
    timestamped_value = when(col(value_col).isNotNull(), struct(time_col, value_col))
    prior_slots_window = (
        Window.partitionBy(*keys)
        .orderBy("_slot")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_values = (
        slotted.groupBy("_slot", *keys)
        .agg(F.max(timestamped_value).alias("_latest"))
        .select(
            "_slot", *keys, F.max("_latest").over(prior_slots_window).alias("_carried")
        )
    )
    latest = greatest(
        "_carried",
        F.max(timestamped_value).over(
            Window.partitionBy("_slot", *keys).orderBy(time_col)
        ),
    )
    return (
        slotted.join(force_shuffle_join(prior_values), ["_slot", *keys])
        .withColumn(value_col, latest[value_col])
        .select(*df.columns)
    )


def find_longest_streak(
    daily_df: DataFrame, key: str, date_col: str, max_gap: int, **measures: Column
) -> DataFrame:
    """Return each key's longest streak of dates at most ``max_gap`` days apart, breaking ties by earliest start.

    ``daily_df`` has one row per key and day, so window size is bounded by the number of days. The result has the key,
    ``streak_days`` (first to last day), ``start_date``, ``end_date`` and the streak's aggregate ``measures``.
    """
    date_window = Window.partitionBy(key).orderBy(date_col)
    streaks = (
        daily_df.withColumn(
            "_breaks", datediff(date_col, lag(date_col).over(date_window)) > max_gap
        )
        .withColumn(
            "_streak", count_if("_breaks").over(_cumulative_window(date_window))
        )
        .groupBy(key, "_streak")
        .agg(
            (datediff(F.max(date_col), F.min(date_col)) + 1)
            .cast("bigint")
            .alias("streak_days"),
            *alias_columns(
                start_date=F.min(date_col), end_date=F.max(date_col), **measures
            ),
        )
    )
    rank_window = Window.partitionBy(key).orderBy(desc("streak_days"), "start_date")
    return (
        streaks.withColumn("_rank", row_number().over(rank_window))
        .filter("_rank = 1")
        .drop("_rank", "_streak")
    )
