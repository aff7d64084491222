"""Change data capture (CDC) feed of the business databases. Each event carries the full row as a JSON payload.

Payloads stay as strings until a job requests fields, so a source can add fields or change types without breaking a load.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_distinct,
    array_size,
    col,
    count,
    explode,
    inline,
    lit,
    size,
    unix_millis,
    when,
)

from voltwarden.functions.aggregates import percent
from voltwarden.functions.columns import as_column, label, alias_columns, all_not_null
from voltwarden.functions.json_text import (
    is_object,
    number,
    explode_json_fields,
    get_value_types,
)
from voltwarden.functions.times import from_epoch_seconds, utc_day
from voltwarden.operators.versions import REMOVED_COLUMN, latest

# The primary key field in each source table's payload.
ID_FIELDS = {
    "alarm_handling": "workorder_id",
    "safety_complaint": "complaint_id",
    "accident_report": "report_id",
    "maintenance_order": "order_id",
}

# Changes are ordered by source timestamp, then by offset in the feed.
CHANGE_VERSION_COLUMNS = ("ts", "log_id")

FieldReader = Callable[[str], Column]


def text(field: str) -> Column:
    """Read a payload field as an unmodified string."""
    return as_column(field)


def epoch_time(field: str) -> Column:
    """Parse a payload field of epoch seconds as a timestamp. The value may be quoted or fractional."""
    return from_epoch_seconds(number(field))


def parse_cdc_messages(messages: DataFrame) -> DataFrame:
    """Parse CDC events from batch or streaming message queue records (``offset``, ``timestamp``, ``value``).

    Each value is a JSON envelope with the new row (``data``) and an update's previous values (``old``). Other
    messages, such as heartbeats, are dropped. The queue must keep all changes to a row in the same partition.
    """
    envelope_schema = (
        "database string, table string, type string, ts bigint, data string, old string"
    )
    parsed = messages.withColumn("value", col("value").cast("string")).select(
        "offset", "timestamp", explode_json_fields("value", envelope_schema)
    )
    return parsed.filter(all_not_null("database", "table", "type", "ts")).select(
        *alias_columns(
            log_id="offset",
            source_db="database",
            source_table="table",
            change_type="type",
            ts="ts",
        ),
        *alias_columns(payload="data", old_values="old", dt=utc_day("timestamp")),
    )


def filter_inserts_and_updates(change_log: DataFrame) -> DataFrame:
    """Keep only inserts and updates, for cases that are retained even after the source deletes them."""
    return change_log.filter(col("change_type").isin("insert", "update"))


def get_latest_changes(
    change_log: DataFrame, source_table: str, field_readers: Mapping[str, FieldReader]
) -> DataFrame:
    """Return the latest change per non-null primary key of ``source_table``, with fields parsed by ``field_readers``.

    The result includes the version columns and the arrival date (``etl_date``). Deletes are flagged as tombstones.
    """
    key = ID_FIELDS[source_table]
    payload_schema = ", ".join(f"{name} string" for name in [key, *field_readers])
    changes = change_log.filter(col("source_table") == source_table).select(
        *CHANGE_VERSION_COLUMNS,
        "change_type",
        "dt",
        explode_json_fields("payload", payload_schema),
    )
    return latest(
        changes.filter(all_not_null(key)), [key], CHANGE_VERSION_COLUMNS
    ).select(
        key,
        *(reader(name).alias(name) for name, reader in field_readers.items()),
        *CHANGE_VERSION_COLUMNS,
        col("dt").alias("etl_date"),
        (col("change_type") == "delete").alias(REMOVED_COLUMN),
    )


def get_state_as_of(change_log: DataFrame, timestamps: Sequence[datetime]) -> DataFrame:
    """Return a point-in-time snapshot of all source tables at each of the timezone-aware ``timestamps``."""
    id_schema = ", ".join(f"{name} string" for name in ID_FIELDS.values())
    record_id = label(
        "source_table", {table: col(name) for table, name in ID_FIELDS.items()}
    )
    snapshot_times = F.filter(
        array(*map(lit, sorted(set(timestamps)))),
        lambda as_of: unix_millis(as_of) >= col("ts"),
    )
    visible_changes = (
        change_log.filter(col("ts") <= unix_millis(lit(max(timestamps))))
        .select("*", explode_json_fields("payload", id_schema))
        .withColumn("record_id", record_id)
        .filter(all_not_null("record_id"))
        .withColumn("as_of", explode(snapshot_times))
    )
    return (
        latest(
            visible_changes,
            ["record_id", "source_table", "as_of"],
            CHANGE_VERSION_COLUMNS,
        )
        .filter(col("change_type") != "delete")
        .select("as_of", "source_table", "record_id", "change_type", "ts", "payload")
    )


def profile_schema_drift(change_log: DataFrame) -> DataFrame:
    """Return the frequency and first and last arrival dates of each payload field and JSON type, per source table."""
    fields = col("_fields")

    def is_last_occurrence(field: Column, index: Column) -> Column:
        return ~array_contains(
            F.slice("_names", index + 2, array_size("_names")), field["key"]
        )

    has_duplicate_keys = size(array_distinct("_names")) < size("_names")
    deduplicated_fields = when(
        has_duplicate_keys, F.filter(fields, is_last_occurrence)
    ).otherwise(fields)
    # Append a null sentinel field to each payload; its count is the table's total number of payloads.
    fields_with_sentinel = array_append(deduplicated_fields, lit(None))
    field_counts = (
        change_log.filter(is_object("payload"))
        .withColumn("_fields", get_value_types("payload"))
        .withColumn("_names", fields["key"])
        .select(
            "source_table",
            "dt",
            inline(fields_with_sentinel).alias("field_name", "json_type"),
        )
        .groupBy("source_table", "field_name", "json_type")
        .agg(
            *alias_columns(
                record_cnt=count("*"), first_dt=F.min("dt"), last_dt=F.max("dt")
            )
        )
    )
    payload_count = F.max("record_cnt").over(Window.partitionBy("source_table"))
    return field_counts.select(
        "source_table",
        "field_name",
        "json_type",
        "record_cnt",
        percent("record_cnt", payload_count).alias("share"),
        "first_dt",
        "last_dt",
    ).filter(all_not_null("field_name"))
