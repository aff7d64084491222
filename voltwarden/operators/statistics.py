"""Order statistics and period comparisons over groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc, month, when, year

from voltwarden.functions.columns import ColumnOrName, alias_columns, all_not_null


def exact_median(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Compute the median of each group's non-null values, averaging the middle two for an even count.

    Rows are first counted per distinct value, so only each group's histogram is sorted rather than all of its rows.
    """
    histogram = (
        df.filter(all_not_null(value_col))
        .groupBy(*keys, value_col)
        .agg(count("*").alias("_cnt"))
    )
    window = Window.partitionBy(*keys)
    cumulative_counts = histogram.select(
        "*",
        *alias_columns(
            _through=F.sum("_cnt").over(window.orderBy(value_col)),
            _half=F.sum("_cnt").over(window) / 2,
        ),
    )
    middle_values = cumulative_counts.filter(
        "_half BETWEEN _through - _cnt AND _through"
    )
    return middle_values.groupBy(*keys).agg(avg(value_col).alias(output_col))


def trimmed_mean(value_col: ColumnOrName) -> Column:
    """Compute the mean excluding one minimum and one maximum, without sorting. Null for fewer than three values."""
    trimmed_count = count(value_col) - 2
    return when(
        trimmed_count > 0,
        (F.sum(value_col) - F.min(value_col) - F.max(value_col)) / trimmed_count,
    )


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], metric_col: str, n: int, rank_col: str
) -> DataFrame:
    """Return each group's top ``n`` rows by descending ``metric_col``. Tied rows share a rank and are all kept."""
    rank = F.rank().over(Window.partitionBy(*keys).orderBy(desc(metric_col)))
    return df.withColumn(rank_col, rank).filter(col(rank_col) <= n)


def lag_months(value_col: str, key: str, month_col: str, months: int) -> Column:
    """Lag ``value_col`` by exactly ``months``, or return null if that month is missing. Expects one row per key and month."""
    window = Window.partitionBy(key).orderBy(year(month_col) * 12 + month(month_col))
    return F.max(value_col).over(window.rangeBetween(-months, -months))
