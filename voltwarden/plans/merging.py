"""Merge changes into a date-partitioned table, writing only to the partitions that change."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, when

from voltwarden.days import Days, collect_distinct_days, build_day_filter
from voltwarden.functions.columns import fill_null, all_not_null
from voltwarden.operators.combine import union_by_name
from voltwarden.operators.versions import REMOVED_COLUMN, drop_tombstones, reconcile
from voltwarden.session import materialize
from voltwarden.sources.warehouse import Table

Enrichment = Callable[[DataFrame], DataFrame]


def merge_into(
    table: Table,
    changes: DataFrame,
    *,
    keys_move: bool = False,
    former_days: Iterable[date | None] = (),
    enrich: Enrichment = lambda df: df,
    revisit: Iterable[date] = (),
    announce: Callable[[Days], None] = lambda days: None,
) -> Days:
    """Merge ``changes`` (one version per key) on the table's key and version columns, and return the affected days.

    New records are appended to their date partition. A partition is rewritten only if an existing row is superseded
    or stale, so the merge is idempotent: a rerun writes nothing, and retrying an interrupted merge gives the same
    table. There is no lookback limit: late changes of any age are merged into their partition.

    - ``keys_move``: a record can move between partitions, so all of them are searched for its previous version.
      Callers that know which partitions may hold previous versions can pass ``former_days`` instead.
    - ``enrich`` adds the columns missing from ``changes``.
    - ``revisit`` lists days whose existing rows are re-enriched because their lookup data may have changed.
    - ``announce`` is called with the days about to change before they are written, unless the table is empty.
    """
    table.repair()
    spec, stored_days = table.spec, table.days()
    if not stored_days:
        table.replace_partitions(enrich(drop_tombstones(changes)))
        return table.days()

    merged_columns = [name for name in table.schema.names if name in changes.columns]
    changes = changes.select(
        *(name for name in changes.columns if name in (*merged_columns, REMOVED_COLUMN))
    )
    if REMOVED_COLUMN in changes.columns and not keys_move:
        changes = _drop_noop_deletes(table, changes)
    changes = materialize(changes)
    affected_df = (
        union_by_name(
            drop_tombstones(changes),
            table.read().join(changes, list(spec.key), "left_semi"),
        )
        if keys_move
        else changes
    )
    stale_days = _find_stale_days(
        table, set(revisit) & stored_days, merged_columns, enrich
    )
    affected_days = collect_distinct_days(affected_df, spec.day).union(
        former_days, stale_days
    )
    if not affected_days:
        return affected_days

    fixed_day_column = None if keys_move or former_days else spec.day
    retained_df, superseded_df, new_df = reconcile(
        table.read(affected_days), changes, spec.key, spec.version, fixed_day_column
    )
    rewrite_days = collect_distinct_days(superseded_df, spec.day) | stale_days
    needs_rewrite, is_stale = (
        fill_null(build_day_filter(spec.day, days), False)
        for days in (rewrite_days, stale_days)
    )
    append_partitions = table.partitions_of(new_df.filter(~needs_rewrite))
    announce(rewrite_days | set(map(table.day_in, append_partitions)))
    # Append new versions before removing old ones, so an interruption never loses a record.
    if append_partitions:
        table.add(enrich(new_df.filter(~needs_rewrite)), append_partitions)
    if rewrite_days:
        unenriched_df = new_df.filter(needs_rewrite).unionByName(
            retained_df.filter(is_stale).select(*merged_columns)
        )
        table.replace_days(
            union_by_name(retained_df.filter(~is_stale), enrich(unenriched_df)),
            rewrite_days,
        )
    return affected_days


def _drop_noop_deletes(table: Table, changes: DataFrame) -> DataFrame:
    """Drop tombstones that cannot match an existing row, and null out the value columns of the remaining ones.

    In a sparse fact table, nearly every change is a tombstone, and most target a partition that does not exist yet.
    The rest are matched to existing rows during reconciliation, so neither side is scanned here.
    """
    spec = table.spec
    is_tombstone = col(REMOVED_COLUMN)
    may_delete = (
        is_tombstone
        & all_not_null(*spec.key)
        & build_day_filter(spec.day, table.days())
    )
    value_columns = changes.drop(
        *spec.key, *spec.version, spec.day, REMOVED_COLUMN
    ).columns
    masked_columns = {name: when(~is_tombstone, col(name)) for name in value_columns}
    return changes.filter(~is_tombstone | may_delete).withColumns(masked_columns)


def _find_stale_days(
    table: Table, days: Days, merged_columns: list[str], enrich: Enrichment
) -> Days:
    """Return the subset of ``days`` with at least one row that would change if re-enriched."""
    if not days:
        return days
    lookup_values = struct(
        *(name for name in table.schema.names if name not in merged_columns)
    )
    reenriched_df = enrich(
        table.read(days).select(*merged_columns, lookup_values.alias("_before"))
    )
    return collect_distinct_days(
        reenriched_df.filter(lookup_values != col("_before")), table.spec.day
    )
