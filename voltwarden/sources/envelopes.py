"""Load directories of JSON CDC envelopes into one change log per source table, and quarantine invalid lines.

An envelope contains the changed row (``data``) and an update's previous values (``old``). Both are stored as JSON
strings, so fields that a source adds later are preserved.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_sort,
    coalesce,
    col,
    expr,
    json_object_keys,
    lit,
    regexp_replace,
    to_json,
    try_element_at,
    when,
)
from pyspark.sql.types import StructType

from voltwarden.days import DayRange
from voltwarden.functions.columns import label, alias_columns, all_not_null
from voltwarden.functions.json_text import parse_object_sql, get_value_types
from voltwarden.functions.times import from_epoch_millis, utc_day
from voltwarden.session import stash
from voltwarden.sources.changes import ID_FIELDS
from voltwarden.sources.folders import Folder
from voltwarden.sources.landing import repartition_for_write, overwrite_partitions
from voltwarden.sources.logs import with_rejection_reason

ENVELOPE_SCHEMA = "position bigint, database string, table string, type string, ts bigint, data string, old string"
STORED_CHANGES_SCHEMA = """
    log_id bigint, source_db string, source_table string, change_type string, ts bigint, record_id string,
    payload string, old_values string, changed_fields array<string>, change_date date, dt date"""


def parse_envelopes(lines: DataFrame) -> DataFrame:
    """Parse each ``line`` into change columns, setting a rejection ``reason`` if it is invalid.

    In addition to the generic JSON rejection reasons, this adds DATA_NOT_OBJECT, UNKNOWN_TABLE and NO_RECORD_ID.
    """

    def get_json_type(field: str) -> Column:
        return try_element_at(
            F.filter("_types", lambda entry: entry["key"] == field), lit(-1)
        )["value"]

    envelope = col("_envelope")
    id_schema = ", ".join(f"{name} string" for name in ID_FIELDS.values())
    # The parser strips the quotes from string values, so restore them to keep the value valid JSON.
    quoted_old_value = regexp_replace(to_json(array(envelope["old"])), r"\A\[|\]\z", "")
    old_keys = when(get_json_type("old") == "object", json_object_keys(envelope["old"]))
    changes = (
        with_rejection_reason(lines)
        .withColumns(
            {
                "_envelope": expr(parse_object_sql("line", ENVELOPE_SCHEMA)),
                "_types": get_value_types("line"),
            }
        )
        .select(
            "line",
            "dt",
            "reason",
            *alias_columns(
                log_id=envelope["position"],
                source_db=envelope["database"],
                source_table=envelope["table"],
                change_type=envelope["type"],
                ts=envelope["ts"],
                payload=when(get_json_type("data") == "object", envelope["data"]),
                old_values=when(
                    get_json_type("old") == "string", quoted_old_value
                ).otherwise(envelope["old"]),
                changed_fields=coalesce(array_sort(array_distinct(old_keys)), array()),
                change_date=utc_day(from_epoch_millis(envelope["ts"])),
            ),
        )
        .withColumn("_ids", expr(parse_object_sql("payload", id_schema)))
        .withColumn(
            "record_id",
            label(
                "source_table",
                {table: col("_ids")[key] for table, key in ID_FIELDS.items()},
            ),
        )
    )
    rejection_reason = (
        when(all_not_null("record_id"), None)
        .when(~all_not_null("payload"), "DATA_NOT_OBJECT")
        .when(col("source_table").isin(*ID_FIELDS), "NO_RECORD_ID")
        .otherwise("UNKNOWN_TABLE")
    )
    return changes.withColumn("reason", coalesce("reason", rejection_reason)).drop(
        "_ids"
    )


class ChangeLogs:
    """Per-table JSON change logs under ``root``, partitioned by change date, and a quarantine for invalid lines.

    Each change date is subpartitioned by arrival date. Loading a new day therefore only appends to a log, and reloading
    a day overwrites only that day's partitions.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = Folder(spark, root)

    def load(self, envelope_root: str, days: DayRange | date | None = None) -> None:
        """Ingest the ``dt=<day>`` text partitions for ``days`` (default: yesterday). Missing partitions are skipped."""
        lines = self._read(
            Folder(self.spark, envelope_root),
            "dt=*",
            DayRange.of(days),
            "text",
            "line string, dt date",
        )
        parsed = stash(parse_envelopes(lines))
        partition_columns = ("source_table", "change_date", "dt")
        accepted = parsed.filter(~all_not_null("reason")).drop("line", "reason")
        overwrite_partitions(
            repartition_for_write(accepted, *partition_columns),
            f"{self.root.path}/accepted",
            "json",
            *partition_columns,
        )
        rejected = (
            parsed.filter(all_not_null("reason"))
            .select("reason", "line", "dt")
            .hint("rebalance", "dt")
        )
        overwrite_partitions(rejected, f"{self.root.path}/quarantined", "json", "dt")

    def read(self, days: DayRange | None = None) -> DataFrame:
        """Read the accepted changes that arrived on ``days`` (default: all days)."""
        accepted_dir = Folder(self.spark, f"{self.root.path}/accepted")
        return self._read(
            accepted_dir,
            "source_table=*/change_date=*/dt=*",
            days,
            "json",
            STORED_CHANGES_SCHEMA,
        )

    def quarantined(self, days: DayRange | None = None) -> DataFrame:
        """Read the quarantined raw lines with their rejection reasons."""
        quarantine_dir = Folder(self.spark, f"{self.root.path}/quarantined")
        return self._read(
            quarantine_dir, "dt=*", days, "json", "reason string, line string, dt date"
        )

    def _read(
        self,
        root: Folder,
        pattern: str,
        days: DayRange | None,
        file_format: str,
        schema_ddl: str,
    ) -> DataFrame:
        partition_dates = {
            name: date.fromisoformat(name.rpartition("=")[2])
            for name in root.matching(pattern)
        }
        paths = [
            f"{root.path}/{name}"
            for name, day in partition_dates.items()
            if days is None or day in days
        ]
        schema = StructType.fromDDL(schema_ddl)
        if not paths:
            return self.spark.range(0).select(
                *(lit(None).cast(field.dataType).alias(field.name) for field in schema)
            )
        return self.spark.read.load(
            paths, file_format, schema, basePath=root.path
        ).select(*schema.names)
