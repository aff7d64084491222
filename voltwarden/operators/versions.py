"""Deduplicate and reconcile record versions: re-sent reports, amended events and row changes."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    lit,
    pmod,
    row_number,
    shiftright,
    struct,
    xxhash64,
)

from voltwarden.functions.columns import (
    has_bit,
    alias_columns,
    all_not_null,
    bitmask_agg,
)
from voltwarden.operators.combine import union_by_name
from voltwarden.session import materialize

# Tombstone flag: marks a version, such as a delete, that supersedes earlier ones but is not stored itself.
REMOVED_COLUMN = "is_removed"

# About 100 MB as a hash table. Larger key sets use a shuffle join.
MAX_BROADCAST_KEYS = 500_000

# Bitmap size in 64-bit words. One million duplicate keys give a false positive rate of about 3%.
BITMAP_WORDS = 500_000


def latest(df: DataFrame, key: Sequence[str], version: Sequence[str]) -> DataFrame:
    """Deduplicate by ``key``, keeping the latest row by the ``version`` columns. Nulls sort lowest.

    Spark applies the rank filter before and after the shuffle, so a heavily duplicated key cannot overload one task.
    """
    window = Window.partitionBy(*key).orderBy(*(desc(name) for name in version))
    return (
        df.withColumn("_rank", row_number().over(window))
        .filter("_rank = 1")
        .drop("_rank")
    )


def split_duplicate_candidates(
    df: DataFrame, key: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose key is known to be unique and rows that may need deduplication.

    Only key hashes are shuffled. Duplicate hashes are recorded in a bounded bitmap that filters the wide rows without
    a shuffle or sort. False positives only add unique rows to the candidates, so hash collisions do not affect
    correctness. ``df`` is read again for each output, so it must be deterministic and should be cheap to compute.
    """

    def get_word_index(hash_value: Column) -> Column:
        return pmod(shiftright(hash_value, 32), lit(BITMAP_WORDS))

    key_hash = xxhash64(*key)
    duplicate_hash = col("_digest")
    duplicates = df.groupBy(key_hash.alias("_digest")).count().filter("count > 1")
    bitmap = materialize(
        duplicates.groupBy(get_word_index(duplicate_hash).alias("_word")).agg(
            bitmask_agg(duplicate_hash).alias("_marks")
        )
    )
    is_candidate = (get_word_index(key_hash) == col("_word")) & has_bit(
        "_marks", key_hash
    )
    return df.join(broadcast(bitmap), is_candidate, "anti"), df.join(
        broadcast(bitmap), is_candidate, "semi"
    )


def drop_tombstones(df: DataFrame) -> DataFrame:
    """Drop tombstone rows and the flag column, if ``df`` has that column."""
    return (
        df.filter(~col(REMOVED_COLUMN)).drop(REMOVED_COLUMN)
        if REMOVED_COLUMN in df.columns
        else df
    )


class ReconcileResult(NamedTuple):
    """The stored rows to keep, the stored rows to delete, and the changes to insert."""

    kept: DataFrame
    superseded: DataFrame
    fresh: DataFrame


def reconcile(
    stored: DataFrame,
    changes: DataFrame,
    key: Sequence[str],
    version: Sequence[str],
    immutable_date_col: str | None = None,
) -> ReconcileResult:
    """Plan an upsert of ``changes``, which hold one version per key, into the ``stored`` rows.

    The higher version wins and ties keep the stored one, so replays and late-arriving older versions are no-ops.
    A version may span several rows, which are kept or removed together. Interrupted merges are repaired: the older
    of two stored versions is removed, and a partially written version is replaced.

    Only keys and versions are shuffled to find the keys present on both sides. There are normally few, so the wide
    rows are filtered without a shuffle. If no key is ever stored under two dates, pass that column as
    ``immutable_date_col``: ``superseded`` then contains only the dates and does not rescan ``stored``.
    """
    row_version = struct(*version)
    aliased_keys = [col(name).alias(f"_{name}") for name in key]
    is_partial = (F.max("_old") == F.max("_new")) & (count("_old") < count("_new"))
    version_aggs = alias_columns(
        _oldest=F.min("_old"),
        _old=F.max("_old"),
        _new=F.max("_new"),
        _partial=is_partial,
    )
    stored_keys = stored.select(
        *aliased_keys,
        *alias_columns(
            _old=row_version, _stored_on=immutable_date_col or lit(None).cast("date")
        ),
    )
    conflicts = materialize(
        union_by_name(
            stored_keys, changes.select(*aliased_keys, row_version.alias("_new"))
        )
        .groupBy(*(f"_{name}" for name in key))
        .agg(*version_aggs, F.max("_stored_on").alias("_stored_on"))
        .filter(all_not_null("_old", "_new"))
    )
    join_hint = "broadcast" if conflicts.count() <= MAX_BROADCAST_KEYS else "merge"
    keys_match = [col(name).eqNullSafe(col(f"_{name}")) for name in key]
    should_replace = (col("_new") > col("_old")) | col("_partial")
    outdated_keys = conflicts.filter(should_replace | (col("_oldest") < col("_old")))
    is_superseded = [*keys_match, should_replace | (row_version < col("_old"))]
    if immutable_date_col:
        superseded = outdated_keys.select(col("_stored_on").alias(immutable_date_col))
    else:
        superseded = stored.join(
            outdated_keys.hint(join_hint), is_superseded, "left_semi"
        )
    return ReconcileResult(
        kept=stored.join(outdated_keys.hint(join_hint), is_superseded, "left_anti"),
        superseded=superseded,
        fresh=drop_tombstones(changes).join(
            conflicts.filter(~should_replace).hint(join_hint), keys_match, "left_anti"
        ),
    )
