"""Log landing zone: partition lines by topic and time, register raw table partitions, and quarantine invalid lines."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    floor,
    lit,
    regexp_extract,
    regexp_replace,
    sequence,
    when,
)

from voltwarden.days import DayRange
from voltwarden.functions.columns import alias_columns, fill_null, all_not_null
from voltwarden.functions.json_text import is_object_sql, parse_record_sql
from voltwarden.functions.times import format_utc_hour, utc_day
from voltwarden.operators.combine import union_by_name
from voltwarden.session import run_concurrently
from voltwarden.sources.folders import Folder
from voltwarden.sources.logs import LOG_SCHEMAS, with_rejection_reason
from voltwarden.sources.warehouse import Warehouse, quote_sql_string

log = logging.getLogger(__name__)

# Telemetry is partitioned by day and hour; the other logs are small enough for daily partitions.
HOURLY_TOPIC = "vehicle_track"
HOURS = tuple(f"{hour:02d}" for hour in range(24))
WHOLE_DAY = "ALL"

LOG_OFFSETS_PER_FILE = 1_000_000


def with_arrival_partitions(lines: DataFrame) -> DataFrame:
    """Add partition columns for each line's UTC arrival date (``dt``) and hour (``hr``)."""
    return lines.withColumns(
        {"dt": utc_day("arrival_time"), "hr": format_utc_hour("arrival_time")}
    )


def repartition_for_write(df: DataFrame, *partition_columns: str) -> DataFrame:
    """Repartition a log so that small output partitions get one file and large ones get a file per ``log_id`` range."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(
        num_partitions, *partition_columns, floor(col("log_id") / LOG_OFFSETS_PER_FILE)
    )


def overwrite_partitions(
    df: DataFrame, path: str, file_format: str, *partition_columns: str
) -> None:
    """Write gzip-compressed files, overwriting only the partitions present in ``df``."""
    writer = df.write.mode("overwrite").options(
        partitionOverwriteMode="dynamic", compression="gzip"
    )
    writer.partitionBy(*partition_columns).format(file_format).save(path)


def write_log_partitions(lines: DataFrame, root: str) -> None:
    """Write the lines of the five logs as gzip text, overwriting the affected partitions."""
    single_line = regexp_replace(fill_null("line", ""), r"\r\n|[\r\n]", " ")
    prepared_df = with_arrival_partitions(lines).withColumn("line", single_line)
    hourly_df = repartition_for_write(
        prepared_df.filter(col("topic") == HOURLY_TOPIC), "dt", "hr"
    ).select("dt", "hr", "line")
    daily_topics = [topic for topic in LOG_SCHEMAS if topic != HOURLY_TOPIC]
    daily_df = repartition_for_write(
        prepared_df.filter(col("topic").isin(daily_topics)), "topic", "dt"
    ).select("topic", "dt", "line")
    run_concurrently(
        lines.sparkSession,
        [
            lambda: overwrite_partitions(
                hourly_df, f"{root}/topic={HOURLY_TOPIC}", "text", "dt", "hr"
            ),
            lambda: overwrite_partitions(daily_df, root, "text", "topic", "dt"),
        ],
    )


class RawLogTables:
    """External tables over the log directories under ``root``. Loading only registers partitions; no data is moved.

    Each log has a text table, ``raw_<topic>_lines``, and a view, ``raw_<topic>``, that parses it into nested columns.
    Invalid lines appear in the view with ``is_record`` false and null columns, so they neither fail reads nor get lost.
    """

    def __init__(self, warehouse: Warehouse, root: str) -> None:
        self.warehouse = warehouse
        self.spark = warehouse.spark
        self.root = Folder(self.spark, root)

    def create(self, adopt: bool = False) -> RawLogTables:
        """Create any missing tables and views. If ``adopt`` is set, recover existing partitions for new tables."""
        self.warehouse.create()
        for topic, schema in LOG_SCHEMAS.items():
            partition_ddl, hour_sql = (
                ("dt date, hr string", "hr")
                if topic == HOURLY_TOPIC
                else ("dt date", f"'{WHOLE_DAY}'")
            )
            self.root.make(f"topic={topic}")
            is_new = not self.spark.catalog.tableExists(self._name(topic))
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {self._name(topic)}_lines (line string) USING TEXT"
                f" PARTITIONED BY ({partition_ddl}) LOCATION {quote_sql_string(f'{self.root.path}/topic={topic}')}"
            )
            if adopt and is_new:
                self.spark.catalog.recoverPartitions(f"{self._name(topic)}_lines")
            self.spark.sql(
                f"CREATE VIEW IF NOT EXISTS {self._name(topic)} AS SELECT record.*, is_record, line, dt, hr FROM ("
                f" SELECT {parse_record_sql('line', schema)} AS record, {is_object_sql('line')} AS is_record,"
                f" line, dt, {hour_sql} AS hr FROM {self._name(topic)}_lines)"
            )
        return self

    def load(self, days: DayRange | date | None = None) -> None:
        """Register partitions for ``days`` (default: yesterday). Warn if any are missing; raise if registration fails."""
        for topic in LOG_SCHEMAS:
            self._attach(topic, DayRange.of(days))

    def read(self, topic: str) -> DataFrame:
        """Read the registered partitions of one log, including its parsed nested columns."""
        return self.spark.table(self._name(topic))

    def attached_days(self, topic: str) -> DataFrame:
        """Return the distinct ``dt`` values of a log's registered partitions, using only catalog metadata."""
        partitions_df = self.spark.sql(f"SHOW PARTITIONS {self._name(topic)}_lines")
        return partitions_df.select(
            regexp_extract("partition", "dt=([^/]+)", 1).cast("date").alias("dt")
        ).distinct()

    def audit(self, days: DayRange) -> DataFrame:
        """Return the load status, line count and valid record count of every partition expected for ``days``."""
        calendar_df = self.spark.range(1).select(
            explode(sequence(lit(days.first), lit(days.last))).alias("dt")
        )
        topic_dfs = []
        for topic in LOG_SCHEMAS:
            hours = lit(list(HOURS) if topic == HOURLY_TOPIC else [WHOLE_DAY])
            lines = (
                self.read(topic)
                .filter(col("dt").between(days.first, days.last))
                .select("dt", "hr", "is_record")
            )
            topic_dfs.append(
                union_by_name(
                    calendar_df.withColumn("hr", explode(hours)), lines
                ).withColumn("topic", lit(topic))
            )
        line_cnt = count("is_record")
        status = when(line_cnt > 0, "LOADED").otherwise("MISSING")
        by_partition = union_by_name(*topic_dfs).groupBy("topic", "dt", "hr")
        return by_partition.agg(
            *alias_columns(
                status=status, line_cnt=line_cnt, record_cnt=count_if("is_record")
            )
        )

    def _attach(self, topic: str, days: DayRange) -> None:
        partitions = {f"dt={day}": f"dt = '{day}'" for day in days}
        pattern = "{" + ",".join(partitions) + "}"
        if topic == HOURLY_TOPIC:
            partitions = {
                f"dt={day}/hr={hour}": f"dt = '{day}', hr = '{hour}'"
                for day in days
                for hour in HOURS
            }
            pattern += "/hr=*"
        existing = set(
            Folder(self.spark, f"{self.root.path}/topic={topic}").matching(pattern)
        )

        if missing := [path for path in partitions if path not in existing]:
            log.warning(
                "%s lacks %d of %d folders, first %s",
                topic,
                len(missing),
                len(partitions),
                missing[0],
            )
        if partition_clauses := [
            f"PARTITION ({spec})"
            for path, spec in partitions.items()
            if path in existing
        ]:
            self.spark.sql(
                f"ALTER TABLE {self._name(topic)}_lines ADD IF NOT EXISTS {' '.join(partition_clauses)}"
            )

    def _name(self, topic: str) -> str:
        return f"{self.warehouse.database}.raw_{topic}"


def validate_and_route_lines(lines: DataFrame, root: str) -> None:
    """Write lines by topic and day to ``verdict=accepted`` or, with a rejection reason, to ``verdict=quarantined``.

    Both outputs are written in a single pass, so each line is validated once and ends up in exactly one of them.
    """
    validated_df = with_arrival_partitions(with_rejection_reason(lines)).withColumn(
        "verdict", when(all_not_null("reason"), "quarantined").otherwise("accepted")
    )
    partition_columns = ("verdict", "topic", "dt")
    output_df = validated_df.select("log_id", "reason", "line", *partition_columns)
    overwrite_partitions(
        repartition_for_write(output_df, *partition_columns),
        root,
        "parquet",
        *partition_columns,
    )


def read_quarantined_lines(spark: SparkSession, root: str) -> DataFrame:
    """Read the lines quarantined by ``validate_and_route_lines``."""
    Folder(spark, root).make("verdict=quarantined")
    reader = spark.read.schema(
        "log_id bigint, reason string, line string, topic string, dt date"
    )
    return reader.parquet(f"{root}/verdict=quarantined").select(
        "log_id", restore_empty_partition_value("topic"), "dt", "reason", "line"
    )


def restore_empty_partition_value(name: str) -> Column:
    """Restore empty strings in a non-nullable partition column. Spark writes them to the default (null) partition."""
    return fill_null(name, "").alias(name)
