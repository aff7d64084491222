"""Helpers for column lists, flags and labels."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bit_or,
    call_function,
    coalesce,
    col,
    concat,
    getbit,
    inline,
    lit,
    md5,
    struct,
    when,
)

ColumnOrName = Column | str

UNKNOWN = "Unknown"
UNKNOWN_KEY = "-1"


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``, returning an existing ``Column`` unchanged."""
    return col(value) if isinstance(value, str) else value


def alias_columns(**columns: ColumnOrName) -> list[Column]:
    """Alias each column with its keyword, so wide selects can be written as ``name=expression``."""
    return [as_column(column).alias(name) for name, column in columns.items()]


def all_not_null(*column_names: str) -> Column:
    """Return true where none of the named columns is null."""
    return reduce(Column.__and__, (col(name).isNotNull() for name in column_names))


def is_non_empty(array: ColumnOrName) -> Column:
    """Return true if the array has at least one element, and false if it is empty or null."""
    return coalesce(array_size(array) > 0, lit(False))


def to_flag(condition: Column) -> Column:
    """Return 1 where ``condition`` is true, and 0 where it is false or null."""
    return when(condition, 1).otherwise(0)


def fill_null(value: ColumnOrName, default: object) -> Column:
    """Replace nulls in ``value`` with the literal ``default``."""
    return coalesce(value, lit(default))


def fill_unknown(value: ColumnOrName) -> Column:
    """Replace nulls in ``value`` with ``UNKNOWN``, the warehouse placeholder for missing strings."""
    return fill_null(value, UNKNOWN)


def label(
    code: ColumnOrName, labels: Mapping[object, object], default: object = None
) -> Column:
    """Map codes to labels by exact match. Unmapped and null codes return ``default``, a literal or a column."""
    code = as_column(code)
    return _build_case_when(
        [(code == key, mapped_value) for key, mapped_value in labels.items()], default
    )


def bucketize(
    value: ColumnOrName, upper_bounds: Sequence[tuple[float, str]], above: str
) -> Column:
    """Return the label of the first bucket with an upper bound >= ``value``, or ``above``. Nulls are preserved."""
    value = as_column(value)
    cases = [(value <= bound, bucket_label) for bound, bucket_label in upper_bounds]
    return _build_case_when([*cases, (value.isNotNull(), above)], None)


def _build_case_when(cases: Sequence[tuple[Column, object]], default: object) -> Column:
    return reduce(
        lambda acc, case: acc.when(*case), cases[1:], when(*cases[0])
    ).otherwise(default)


def unpivot_columns(
    name_column: str, value_column: str, **values: ColumnOrName
) -> Column:
    """Return a generator expression that unpivots ``values`` into one (name, value) row per keyword."""
    pairs = [
        struct(lit(name).alias(name_column), as_column(value).alias(value_column))
        for name, value in values.items()
    ]
    return inline(F.array(*pairs))


def hash_key(*key_columns: ColumnOrName) -> Column:
    """Build a deterministic surrogate key: the MD5 of the concatenated columns, or null if any is null."""
    return md5(concat(*(as_column(column).cast("string") for column in key_columns)))


def bitmask_agg(value: Column) -> Column:
    """Aggregate integers into a 64-bit bitmask, setting the bit at each value modulo 64."""
    return bit_or(
        call_function(
            "shiftleft", lit(1).cast("long"), value.bitwiseAND(63).cast("int")
        )
    )


def has_bit(bitmask: ColumnOrName, value: Column) -> Column:
    """Check whether the bit for ``value`` is set in a bitmask built by ``bitmask_agg``."""
    return getbit(bitmask, value.bitwiseAND(63).cast("int")) == 1
