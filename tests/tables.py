"""Test helpers for building small raw tables and collecting results as Python values."""

from __future__ import annotations

import itertools
import json
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from voltwarden.sources.inputs import SCHEMAS

VIN = "TESTVIN0000000001"
OTHER_VIN = "TESTVIN0000000002"

_id_counter = itertools.count()


def day(day_number: int) -> date:
    """Return the date for ``day_number``, where day 1 is 1 March 2024."""
    return date(2024, 2, 29) + timedelta(days=day_number)


def make_timestamp(
    day_number: int, hours: float = 0, minutes: float = 0, seconds: float = 0
) -> datetime:
    """Return the timestamp at the given offset from 00:00 UTC on ``day(day_number)``."""
    return datetime(2024, 2, 29, tzinfo=UTC) + timedelta(
        day_number, hours=hours, minutes=minutes, seconds=seconds
    )


def make_telemetry_row(
    collect_time: datetime, received: datetime | None = None, **fields
) -> dict:
    """Build a telemetry row with a unique message ID. ``received`` defaults to ``collect_time``."""
    received = received or collect_time
    arrival_fields = {
        "receive_time": received,
        "dt": received.date(),
        "hr": f"{received:%H}",
    }
    return {
        "msg_id": f"M{next(_id_counter):08d}",
        "vin": VIN,
        "collect_time": collect_time,
        **arrival_fields,
        **fields,
    }


def make_log_row(arrival_day: int, **fields) -> dict:
    """Build a log row with the next ``log_id``."""
    return {"log_id": next(_id_counter), "dt": day(arrival_day), **fields}


def change(
    source_table: str,
    change_time: datetime,
    arrival_day: int,
    change_type: str = "update",
    **payload,
) -> dict:
    """Build a change data capture (CDC) row. Payload timestamps are serialized as epoch seconds."""
    payload_json = json.dumps(payload, default=lambda ts: int(ts.timestamp()))
    envelope = {
        "source_db": "test",
        "source_table": source_table,
        "change_type": change_type,
    }
    return make_log_row(
        arrival_day,
        **envelope,
        ts=int(change_time.timestamp() * 1000),
        payload=payload_json,
    )


def make_log_line(
    topic: str, line: str | dict | None, arrival_time: datetime = make_timestamp(1)
) -> dict:
    """Build a raw log line row, serializing ``line`` as JSON if it is a dict."""
    text = json.dumps(line, ensure_ascii=False) if isinstance(line, dict) else line
    return {
        "log_id": next(_id_counter),
        "topic": topic,
        "line": text,
        "arrival_time": arrival_time,
    }


def _to_arrow_table(rows: list[dict], ddl: str) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(StructType.fromDDL(ddl)))


def write_tables(output_dir: Path, **tables: list[dict]) -> str:
    """Write every raw table to ``output_dir`` as Parquet. Omitted tables are written empty."""
    for name, ddl in SCHEMAS.items():
        pq.write_table(
            _to_arrow_table(tables.pop(name, []), ddl), output_dir / f"{name}.parquet"
        )
    assert not tables, f"no such raw tables: {list(tables)}"
    return str(output_dir)


def create_df(spark: SparkSession, ddl: str, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema."""
    column_names = StructType.fromDDL(ddl).names
    return spark.createDataFrame(
        _to_arrow_table([dict(zip(column_names, row)) for row in rows], ddl)
    )


def with_read_counter(df: DataFrame, read_counter: Accumulator) -> DataFrame:
    """Wrap ``df`` so that every row read increments ``read_counter``."""
    return df.sparkSession.createDataFrame(
        df.rdd.map(lambda row: read_counter.add(1) or row), df.schema
    )


def values(df: DataFrame, *columns) -> list:
    """Collect rows as sorted tuples (nulls first), or as scalars if there is only one column."""
    table = (df.select(*columns) if columns else df).toArrow()
    rows = zip(*(column.to_pylist() for column in table.columns))
    sorted_rows = sorted(
        rows, key=lambda row: [(value is not None, value) for value in row]
    )
    return [row[0] for row in sorted_rows] if table.num_columns == 1 else sorted_rows
