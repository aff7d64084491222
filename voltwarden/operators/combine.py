"""Combine DataFrames with different schemas."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def align(keys: Sequence[str], *dfs: DataFrame) -> DataFrame:
    """Combine the columns of DataFrames that have one row per key, keeping keys present in any input.

    Equivalent to a chain of full outer joins, but needs only one shuffle and allows filters on the keys to be pushed
    down to every input.
    """
    unioned = union_by_name(*dfs)
    value_cols = [name for name in unioned.columns if name not in keys]
    return unioned.groupBy(*keys).agg(*(F.max(name).alias(name) for name in value_cols))
