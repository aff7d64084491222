"""Joins that handle data skew by broadcasting or salting."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import BinaryType, DataType, NumericType, StringType

from voltwarden.session import materialize

# A key is hot if it accounts for more than 1 / MAX_HOT_KEYS of the rows, which also bounds the number of hot keys.
MAX_HOT_KEYS = 100
NUM_SALTS = 128

# Maximum in-memory size of a broadcast table, and the per-row overhead used to estimate that size.
MAX_BROADCAST_BYTES = 32 << 20
ROW_OVERHEAD_BYTES = 48


def find_hot_keys(df: DataFrame, key: str, least: int = 1) -> tuple:
    """Return the ``key`` values that account for over 1% of ``df`` and ``least`` or more rows. May include null."""
    top_counts = (
        df.rollup(key).count().orderBy(desc("count")).limit(1 + MAX_HOT_KEYS).collect()
    )
    total_rows = max((count for _, count in top_counts), default=0)
    return tuple(
        value
        for value, count in top_counts
        if count * MAX_HOT_KEYS > total_rows and count >= least
    )


@dataclass(frozen=True)
class Salting:
    """Distribute the rows of ``hot_keys`` across tasks, salted by a hash of the ``spread_by`` columns.

    Only the lookup rows for hot keys are replicated, so a broadcastable table stays small enough to broadcast. The
    salt is deterministic, so a retried task sends each row to the same partition.
    """

    hot_keys: tuple = ()
    spread_by: tuple[str, ...] = ()

    @classmethod
    def of(cls, df: DataFrame, key: str, *spread_by: str) -> Salting:
        """Create a ``Salting`` for the hot values of ``key`` in ``df``."""
        return cls(find_hot_keys(df, key), spread_by)

    def lookup(
        self, df: DataFrame, table: DataFrame, key: str, condition: Column
    ) -> DataFrame:
        """Left join on ``key`` and ``condition``. The two sides must share no other column name."""
        if self.hot_keys:
            salt_count = when(
                col(key).isNull() | col(key).isin(*self.hot_keys), NUM_SALTS
            ).otherwise(1)
            df = df.withColumn("_salt", pmod(F.hash(*self.spread_by), salt_count))
            table = table.filter(col(key).isNotNull()).withColumn(
                "_copy", explode(sequence(lit(0), salt_count - 1))
            )
            condition = condition & (col("_salt") == col("_copy"))
        joined = df.join(
            table.withColumnRenamed(key, "_key"),
            (col(key) == col("_key")) & condition,
            "left",
        )
        return joined.drop("_key", "_salt", "_copy")


UNSALTED = Salting()


def skew_aware_join(
    df: DataFrame,
    table: DataFrame,
    keys: list[str],
    how: str = "left",
    like: DataFrame | None = None,
) -> DataFrame:
    """Perform an inner, left, semi or anti join that tolerates arbitrary key skew in ``df``.

    ``table`` is materialized and broadcast if its estimated size is small enough. Otherwise the join is salted.
    The result is the same either way.
    """
    table = materialize(table)
    if fits_broadcast(table):
        return df.join(broadcast(table), keys, how)
    return salted_join(df, table, keys, how, like)


def salted_join(
    df: DataFrame,
    table: DataFrame,
    keys: list[str],
    how: str = "left",
    like: DataFrame | None = None,
) -> DataFrame:
    """Perform a shuffle join, salting the rows of each hot key by their source partition ID.

    Hot keys are detected in ``df``, or in ``like`` if given, which should have the same keys and be cheaper to scan.
    """
    key_hash = xxhash64(*keys)
    table = force_shuffle_join(table)
    hashed_keys = (df if like is None else like).select(key_hash.alias("key"))
    if not (
        hot_keys := set(find_hot_keys(hashed_keys, "key", least=NUM_SALTS)) - {None}
    ):
        return df.join(table, keys, how)
    salt_count = when(key_hash.isin(*hot_keys), NUM_SALTS).otherwise(1)
    df = df.withColumn("_salt", pmod(spark_partition_id(), salt_count))
    table = table.withColumn("_salt", explode(sequence(lit(0), salt_count - 1)))
    return df.join(table, [*keys, "_salt"], how).drop("_salt")


def force_shuffle_join(table: DataFrame) -> DataFrame:
    """Hint a sort-merge join so that ``table`` is not collected on the driver for a broadcast.

    Intended for tables that grow with both fleet size and time. Spark estimates table size from file size, and daily
    snapshots compress so well that it would otherwise broadcast millions of rows.
    """
    return table.hint("merge")


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Materialize a lookup table and broadcast it only if its estimated size is within the limit."""
    table = materialize(table)
    return broadcast(table) if fits_broadcast(table) else force_shuffle_join(table)


def fits_broadcast(table: DataFrame) -> bool:
    """Scan ``table`` and return whether its estimated size is at most ``MAX_BROADCAST_BYTES``."""
    row_bytes = sum(
        (
            _estimate_bytes(table[f"`{field.name}`"], field.dataType)
            for field in table.schema
        ),
        ROW_OVERHEAD_BYTES,
    )
    return (table.agg(F.sum(row_bytes)).first()[0] or 0) <= MAX_BROADCAST_BYTES


def _estimate_bytes(value: Column, kind: DataType) -> Column:
    if isinstance(kind, NumericType):
        return lit(8)
    content = (
        value if isinstance(kind, (StringType, BinaryType)) else value.cast("string")
    )
    return 8 + zeroifnull(octet_length(content)).cast("long")
