"""Masking functions for personally identifiable information (PII)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    concat,
    floor,
    least,
    left,
    lit,
    repeat,
    right,
    substring,
    when,
)

from voltwarden.functions.columns import ColumnOrName, fill_unknown


def mask_name(name: ColumnOrName) -> Column:
    """Mask a name as its first character plus two asterisks, or one asterisk if no characters were removed."""
    mask = when(F.length(name) <= 1, "*").otherwise("**")
    return fill_unknown(concat(substring(name, 1, 1), mask))


def mask_middle(value: ColumnOrName, head: int, tail: int) -> Column:
    """Mask a value with asterisks, keeping up to ``head`` leading and ``tail`` trailing characters.

    Short values keep fewer characters so that at least half is always masked. The length is preserved.
    """
    length = F.length(value)
    prefix_length = least(lit(head), ceil(floor(length / 2) / 2)).cast("int")
    suffix_length = least(lit(tail), floor(length / 2) - prefix_length).cast("int")
    mask = repeat(lit("*"), length - prefix_length - suffix_length)
    return fill_unknown(
        concat(left(value, prefix_length), mask, right(value, suffix_length))
    )
