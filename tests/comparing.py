"""Compare Spark results with DuckDB's, regardless of row order."""

from __future__ import annotations

import math
from datetime import UTC, datetime

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from voltwarden.sources.inputs import SCHEMAS


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the raw tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def _normalize_value(value: object) -> object:
    if isinstance(value, list):
        return tuple(map(_normalize_value, value))
    if isinstance(value, dict):
        return tuple(map(_normalize_value, value.values()))
    return value.astimezone(UTC) if isinstance(value, datetime) else value


def _sort_key(value: object) -> tuple:
    if isinstance(value, tuple):
        return (True, [_sort_key(item) for item in value])
    return (value is not None, round(value, 6) if isinstance(value, float) else value)


def _same(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(left, tuple) and isinstance(right, tuple):
        return len(left) == len(right) and all(map(_same, left, right))
    return left == right


def _type_name(data_type: pa.DataType) -> str:
    if pa.types.is_list(data_type):
        return f"list of {_type_name(data_type.value_type)}"
    return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and order match, and that rows match within floating-point tolerance."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    actual_columns, expected_columns = (
        [(f.name, _type_name(f.type)) for f in t.schema] for t in (actual, expected)
    )
    assert (
        actual_columns == expected_columns
    ), f"columns {actual_columns} instead of {expected_columns}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"

    # Sort by non-double columns first so that floating-point error cannot misalign the rows.
    names = [
        name
        for name, dtype in sorted(
            actual_columns, key=lambda column: "double" in column[1]
        )
    ]
    actual_rows, expected_rows = (
        sorted(
            zip(*(map(_normalize_value, table[name].to_pylist()) for name in names)),
            key=_sort_key,
        )
        for table in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        if actual_row != expected_row:
            differences = {
                name: pair
                for name, *pair in zip(names, actual_row, expected_row)
                if not _same(*pair)
            }
            assert (
                not differences
            ), f"{differences} (actual, expected) in {dict(zip(names, actual_row))}"
