"""Ratios, exact sums and partial aggregates that can be rolled up to a coarser grain."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, try_divide, when

from voltwarden.functions.columns import ColumnOrName, as_column, fill_null
from voltwarden.functions.units import tenths


def ratio(numerator: ColumnOrName, denominator: ColumnOrName, per: float = 1) -> Column:
    """Return ``numerator / denominator`` scaled by ``per``, or null if the denominator is zero or null."""
    return try_divide(as_column(numerator) * float(per), as_column(denominator))


def percent(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return ``numerator`` as a percentage of ``denominator``, or null if the denominator is zero or null."""
    return ratio(numerator, denominator, per=100)


def positive_or_null(value: ColumnOrName) -> Column:
    """Return ``value`` if it is positive, otherwise null."""
    return when(as_column(value) > 0, as_column(value))


def count_matching(column: str, *values: object) -> Column:
    """Count the rows where ``column`` equals one of ``values``."""
    return count_if(col(column).isin(*values))


def total(value: ColumnOrName) -> Column:
    """Sum ``value``, returning 0 instead of null when there are no non-null values."""
    return fill_null(F.sum(value), 0)


def exact_sum(value: ColumnOrName) -> Column:
    """Sum values with one decimal place without floating-point drift, so offsetting amounts total exactly 0."""
    return F.sum(tenths(value)) / 10


def build_partial_means(**values: ColumnOrName) -> list[Column]:
    """Build ``<name>_sum`` and ``<name>_cnt`` aggregates for each value so its mean can be rolled up later."""
    return [
        agg_expr
        for name, value in values.items()
        for agg_expr in (
            F.sum(value).alias(f"{name}_sum"),
            count(value).alias(f"{name}_cnt"),
        )
    ]


def finalize_mean(name: str) -> Column:
    """Compute the mean from a single row's ``build_partial_means`` columns."""
    return ratio(f"{name}_sum", f"{name}_cnt")


def merge_partial_means(name: str) -> Column:
    """Merge ``build_partial_means`` columns into a mean that weights every original value equally."""
    return ratio(F.sum(f"{name}_sum"), F.sum(f"{name}_cnt"))


@dataclass(frozen=True)
class TwoPhaseAggregates:
    """Named aggregates computed in two phases: partial aggregation, then a merge of the partial results."""

    sums: Mapping[str, ColumnOrName] = field(default_factory=dict)
    mins: Mapping[str, ColumnOrName] = field(default_factory=dict)
    maxes: Mapping[str, ColumnOrName] = field(default_factory=dict)
    means: Mapping[str, ColumnOrName] = field(default_factory=dict)

    def of_rows(self) -> list[Column]:
        """Return the partial aggregates over input rows. Means use the ``build_partial_means`` columns."""
        return [
            *(F.sum(value).alias(name) for name, value in self.sums.items()),
            *(F.min(value).alias(name) for name, value in self.mins.items()),
            *(F.max(value).alias(name) for name, value in self.maxes.items()),
            *build_partial_means(**self.means),
        ]

    def of_pieces(self) -> list[Column]:
        """Return aggregates that merge the partial results of ``of_rows``, keeping the same column names."""
        partial_mean_columns = [
            f"{name}_{suffix}" for name in self.means for suffix in ("sum", "cnt")
        ]
        return [
            *(F.sum(name).alias(name) for name in [*self.sums, *partial_mean_columns]),
            *(F.min(name).alias(name) for name in self.mins),
            *(F.max(name).alias(name) for name in self.maxes),
        ]
