"""Slowly changing dimensions (SCD Type 2): one row per version, valid from ``start_date`` through ``end_date``."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_add,
    date_sub,
    floor,
    inline,
    lag,
    lead,
    lit,
    struct,
    unix_date,
)

from voltwarden.functions.columns import (
    ColumnOrName,
    as_column,
    has_bit,
    alias_columns,
    fill_null,
    bitmask_agg,
)
from voltwarden.operators.combine import union_by_name
from voltwarden.operators.skew import (
    UNSALTED,
    Salting,
    skew_aware_join,
    broadcast_if_small,
)

OPEN_END = date(9999, 12, 31)


def build_history(
    snapshots: DataFrame, key: str, tracked_cols: Sequence[ColumnOrName]
) -> DataFrame:
    """Build an SCD Type 2 history, starting a new version whenever a value in ``tracked_cols`` changes.

    ``snapshots`` has at most one row per key and ``start_date``, so window size is bounded by the number of days.
    It may mix stored versions with any number of new snapshots, so both a nightly merge and a backfill take a single
    shuffle. A key that is missing from a snapshot keeps its version open.
    """
    window = Window.partitionBy(key).orderBy("start_date")
    values = struct(
        *(
            as_column(column).alias(f"_{index}")
            for index, column in enumerate(tracked_cols)
        )
    )
    changes = snapshots.withColumn(
        "_same", values.eqNullSafe(lag(values).over(window))
    ).filter("NOT _same")
    end_date = fill_null(date_sub(lead("start_date").over(window), 1), OPEN_END)
    return changes.drop("_same").withColumn("end_date", end_date)


def extend_history(
    history: DataFrame,
    snapshots: DataFrame,
    key: str,
    tracked_cols: Sequence[ColumnOrName],
    since: date,
) -> DataFrame:
    """Merge all snapshots from ``since`` onward into a history. Reruns rebuild versions without duplicating them."""
    prior_versions = history.filter(col("start_date") < since).drop("end_date")
    return build_history(prior_versions.unionByName(snapshots), key, tracked_cols)


def versions_on(history: DataFrame, as_of_date: date = OPEN_END) -> DataFrame:
    """Return the versions valid on ``as_of_date``, or the current versions by default."""
    return history.filter(lit(as_of_date).between(col("start_date"), col("end_date")))


def join_version(
    df: DataFrame,
    history: DataFrame,
    key: str,
    date_col: str,
    salting: Salting = UNSALTED,
) -> DataFrame:
    """Left join each row to the version valid on its ``date_col``. No rows are dropped or duplicated."""
    versions = history.withColumnsRenamed({"start_date": "_start", "end_date": "_end"})
    is_valid_on_date = col(date_col).between(col("_start"), col("_end"))
    return salting.lookup(df, versions, key, is_valid_on_date).drop("_start", "_end")


def join_daily_snapshot(
    df: DataFrame, snapshots: DataFrame, key: str, salting: Salting | None = None
) -> DataFrame:
    """Left join each row on ``key`` to the snapshot (``dt``) for its ingestion date (``etl_date``).

    Pass ``salting`` if the hot keys are known. Otherwise skew is handled automatically.
    """
    if salting is None:
        return skew_aware_join(
            df, snapshots.withColumnRenamed("dt", "etl_date"), [key, "etl_date"]
        )
    return salting.lookup(
        df, broadcast_if_small(snapshots), key, col("etl_date") == col("dt")
    ).drop("dt")


def join_slowly_changing_snapshot(
    df: DataFrame, snapshots: DataFrame, key: str, salting: Salting
) -> DataFrame:
    """Like ``join_daily_snapshot``, for snapshots that have one row per key and day and rarely change.

    Identical rows in each 64-day period are compacted into one row with a bitmask of days. The lookup then scales with
    fleet size rather than history length, and a wide ``df`` needs no shuffle as long as the lookup can be broadcast.
    """
    snapshot_day = unix_date("dt")
    etl_day = unix_date("etl_date")
    periods = snapshots.groupBy(
        *snapshots.drop("dt").columns, floor(snapshot_day / 64).alias("_period")
    )
    compacted = broadcast_if_small(
        periods.agg(bitmask_agg(snapshot_day).alias("_days"))
    )
    matches_etl_day = (floor(etl_day / 64) == col("_period")) & has_bit(
        "_days", etl_day
    )
    return salting.lookup(df, compacted, key, matches_etl_day).drop("_period", "_days")


def with_active_version_count(
    df: DataFrame,
    history: DataFrame,
    date_col: str,
    output_col: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add the number of versions with the same ``by`` values that are active on each row's ``date_col``.

    Uses a running total of net daily changes instead of joining each version to every day it covers.
    ``df`` must already be aggregated to the same grain, so window size is bounded by the number of days.
    """
    boundary_events = array(
        struct(*alias_columns(_day="start_date", _change=lit(1))),
        struct(*alias_columns(_day=date_add("end_date", 1), _change=lit(-1))),
    )
    deltas = (
        history.select(*by, inline(boundary_events))
        .groupBy(*by, "_day")
        .agg(F.sum("_change").alias("_change"))
    )
    active_count = F.sum("_change").over(Window.partitionBy(*by).orderBy(date_col))
    with_counts = union_by_name(
        df, deltas.withColumnRenamed("_day", date_col)
    ).withColumn(output_col, fill_null(active_count, 0))
    return with_counts.filter("_change IS NULL").drop("_change")
