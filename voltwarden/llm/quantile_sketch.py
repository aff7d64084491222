"""DDSketch (Masson, Rim and Lee, VLDB 2019), a mergeable quantile sketch, stored as DataFrame rows.

A sketch counts values in buckets whose bounds grow geometrically. Sketches merge by adding counts, so Spark's partial
aggregation merges them before the shuffle, and the result does not depend on how the rows were partitioned.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    greatest,
    lit,
    log,
    sort_array,
    struct,
    when,
)

from voltwarden.functions.columns import alias_columns

RELATIVE_ERROR = 0.005
BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)


def sketch(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Sketch the non-negative values of ``value_col`` per group as ``bucket`` and ``n``. Zeros go in the null bucket."""
    bucket = when(
        col(value_col) > 0, ceil(log(value_col) / math.log(BUCKET_GROWTH_FACTOR))
    )
    return (
        df.filter(col(value_col) >= 0)
        .groupBy(*keys, bucket.alias("bucket"))
        .agg(count("*").alias("n"))
    )


def merge(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches by ``keys``, either to combine batches or to roll up to a coarser grouping."""
    return sketches.groupBy(*keys, "bucket").agg(F.sum("n").alias("n"))


def estimate_quantiles(
    sketches: DataFrame, keys: Sequence[str], **probabilities: float
) -> DataFrame:
    """Return each group's count ``n`` and one quantile column per named probability, accurate to ``RELATIVE_ERROR``.

    A sketch has 230 buckets per order of magnitude regardless of the number of values, so it fits in a single row.
    """

    def estimate_quantile(probability: float) -> Column:
        def accumulate_until_rank(acc: Column, entry: Column) -> Column:
            updated = struct(
                *alias_columns(bucket=entry["bucket"], n=acc["n"] + entry["n"])
            )
            return when(
                acc["n"] < greatest(probability * col("n"), lit(1)), updated
            ).otherwise(acc)

        initial = struct(
            *alias_columns(bucket=lit(None).cast("long"), n=lit(0).cast("long"))
        )
        bucket = aggregate("buckets", initial, accumulate_until_rank)["bucket"]
        return coalesce(
            2 * F.pow(BUCKET_GROWTH_FACTOR, bucket) / (BUCKET_GROWTH_FACTOR + 1),
            lit(0.0),
        )

    sorted_buckets = sort_array(collect_list(struct("bucket", "n")))
    histograms = sketches.groupBy(*keys).agg(
        *alias_columns(n=F.sum("n"), buckets=sorted_buckets)
    )
    return histograms.select(
        *keys,
        "n",
        *(estimate_quantile(p).alias(name) for name, p in probabilities.items()),
    )
