"""Warehouse tables: external tables registered in the Spark catalog, with writes that support idempotent loads."""

from __future__ import annotations

import re
import uuid
from collections import Counter
from collections.abc import Collection, Iterable
from dataclasses import dataclass
from datetime import date
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, concat_ws, lit, pmod
from pyspark.sql.types import StructType

from voltwarden.days import Days, build_day_filter
from voltwarden.functions.columns import fill_null
from voltwarden.functions.times import TIMESTAMP_FORMAT
from voltwarden.session import new_scratch_path
from voltwarden.sources.folders import Folder


@dataclass(frozen=True)
class StorageFormat:
    """A Spark file format and its read/write options."""

    file_format: str
    options: tuple[tuple[str, str], ...]


# Snappy's window is at most 64 KiB, so larger chunks would only increase memory use per open file.
ORC = StorageFormat("orc", (("compression", "snappy"), ("orc.compress.size", "65536")))
ZSTD_ORC = StorageFormat("orc", (("compression", "zstd"),))
TAB_SEPARATED = StorageFormat(
    "csv", (("sep", "\t"), ("nullValue", r"\N"), ("timestampFormat", TIMESTAMP_FORMAT))
)

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Once a partition contains files from this many writes, the next write compacts it.
MAX_WRITES_PER_PARTITION = 32


@dataclass(frozen=True)
class TableSpec:
    """The schema and storage layout of a warehouse table.

    ``columns`` is the public schema; ``internal`` lists extra columns stored for later loads. Both are DDL strings.
    The table is partitioned by ``day`` and then by ``subpartition``, whichever are set. For merged tables, ``key``
    is the primary key and ``version`` orders the versions of a record. Files are sorted by ``sort_by``. If
    ``buckets`` is set, the table is bucketed by the first ``sort_by`` column.
    """

    name: str
    purpose: str
    columns: str
    internal: str = ""
    day: str | None = None
    subpartition: str | None = None
    key: tuple[str, ...] = ()
    version: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()
    buckets: int = 0
    storage: StorageFormat = ORC

    @property
    def partition_by(self) -> list[str]:
        return [name for name in (self.day, self.subpartition) if name]


class Table:
    """Read and write access to a warehouse table."""

    def __init__(self, warehouse: Warehouse, spec: TableSpec) -> None:
        self.spark = warehouse.spark
        self.spec = spec
        self.name = f"{warehouse.database}.{spec.name}"
        self.folder = Folder(self.spark, f"{warehouse.root}/{spec.name}")
        declared_schema = StructType.fromDDL(
            ", ".join(filter(None, [spec.columns, spec.internal]))
        )
        data_fields = [
            field for field in declared_schema if field.name not in spec.partition_by
        ]
        self.schema = StructType(
            [*data_fields, *(declared_schema[name] for name in spec.partition_by)]
        )

    def create(self) -> None:
        """Create the table if it does not exist. Existing data at its location is registered, never dropped."""
        if self.spark.catalog.tableExists(self.name):
            return
        spec = self.spec
        layout = (
            f"PARTITIONED BY ({', '.join(spec.partition_by)})"
            if spec.partition_by
            else ""
        )
        if spec.buckets:
            layout += f" CLUSTERED BY ({spec.sort_by[0]}) SORTED BY ({', '.join(spec.sort_by)})"
            layout += f" INTO {spec.buckets} BUCKETS"
        location = (
            "" if spec.partition_by else self._generation("generation-*/_COMPLETE")
        )
        options = [*spec.storage.options, ("partitionOverwriteMode", "dynamic")]
        options_sql = ", ".join(
            f"{quote_sql_string(key)} {quote_sql_string(value)}"
            for key, value in options
        )
        self.folder.make(location)
        self.spark.sql(
            f"CREATE TABLE {self.name} ({self.schema.toDDL()}) USING {spec.storage.file_format}"
            f" OPTIONS ({options_sql}) {layout}"
            f" COMMENT {quote_sql_string(spec.purpose)} LOCATION {quote_sql_string(f'{self.folder.path}/{location}')}"
        )
        if self.folder.matching("*=*"):
            self.spark.catalog.recoverPartitions(self.name)

    def repair(self) -> None:
        """Recover partitions lost when an application crashed during a commit.

        Spark writes new partitions to a staging directory, then deletes each old partition just before moving its
        replacement in. A complete but leftover staging directory may therefore hold the only copy of a partition.
        The table's writer must call this before relying on existing rows.
        """
        if self.folder.matching("_temporary"):
            # Otherwise the next append would also commit the completed task output of the failed one.
            self.folder.move("_temporary", f"_abandoned-{uuid.uuid4().hex}")
        partition_glob = "/".join(f"{name}=*" for name in self.spec.partition_by)
        completed_dirs, recovered_dirs = (
            {
                marker.partition("/")[0]
                for marker in self.folder.matching(f".spark-staging-*/{name}")
            }
            for name in ("_SUCCESS", "_RECOVERED")
        )
        for staging_dir in completed_dirs - recovered_dirs:
            staged = {
                name.partition("/")[2]
                for name in self.folder.matching(f"{staging_dir}/{partition_glob}")
            }
            for partition in staged - set(self.folder.matching(partition_glob)):
                self.folder.move(f"{staging_dir}/{partition}", partition)
            self.spark.catalog.recoverPartitions(self.name)
            self.folder.write_text(f"{staging_dir}/_RECOVERED", "")

    def days(self) -> Days:
        """Return the days that have a partition, using catalog metadata only."""
        return set(map(self.day_in, self._partitions()))

    def read(self, days: Iterable[date | None] | None = None) -> DataFrame:
        """Read the current rows, including internal columns, optionally limited to the partitions for ``days``.

        Partitions are read by path. A catalog read of a bucketed table would run one task per bucket, skewed by the
        highest-volume vehicle, and some metastores reject a filter on a date that may be null.
        """
        if not self.spec.partition_by:
            return self.spark.table(self.name)
        return self._load(self._partitions(days))

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Return the names of the target partitions for ``df``, whether or not they exist."""
        return {
            row[0] for row in df.select(self._partition_name()).distinct().collect()
        }

    def read_partitions(self, partitions: Collection[str]) -> DataFrame:
        """Read the named partitions without listing or opening files in any others."""
        return self._load(self._existing(partitions))

    def _load(self, partitions: Collection[str]) -> DataFrame:
        if not partitions:
            return self.spark.table(self.name).limit(0)
        paths = [f"{self.folder.path}/{name}" for name in partitions]
        storage = self.spec.storage
        reader = self.spark.read.options(
            basePath=self.folder.path, **dict(storage.options)
        )
        return reader.load(paths, storage.file_format, self.schema)

    def published(self) -> DataFrame:
        """Read the table without its internal columns."""
        return self.read().select(*StructType.fromDDL(self.spec.columns).names)

    def replace(self, df: DataFrame) -> None:
        """Overwrite an unpartitioned table; ``df`` may be derived from the table itself.

        Data is written to a new generation directory, and the table location is switched only after the write
        completes. Earlier generations remain as backups.
        """
        generation = self._generation("generation-*", step=1)
        storage = self.spec.storage
        location = f"{self.folder.path}/{generation}"
        self._arranged(df).write.save(
            location, storage.file_format, **dict(storage.options)
        )
        self.folder.write_text(f"{generation}/_COMPLETE", "")
        self.spark.sql(
            f"ALTER TABLE {self.name} SET LOCATION {quote_sql_string(location)}"
        )

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
        self._arranged(df).write.insertInto(self.name, overwrite=True)

    def add(self, df: DataFrame, partitions: Collection[str]) -> None:
        """Append ``df``, whose rows belong to ``partitions``, as new files.

        An interrupted call may leave a partial append, so the caller must first check which rows already exist.
        ``df`` is evaluated once, or twice if a partition needs compaction or was left unregistered by such a call.
        """
        existing = self._existing(partitions)
        fragmented = self._fragmented(existing)
        # Files in a directory that is missing from the catalog are invisible to the caller, so overwrite them.
        unregistered = {
            name for name in set(partitions) - existing if self.folder.has(name)
        }
        append_partitions = set(partitions) - fragmented - unregistered
        should_append = self._partition_name().isin(*append_partitions)
        if append_partitions:
            self._arranged(df.filter(should_append)).write.insertInto(self.name)
        if len(append_partitions) < len(partitions):
            remaining_df = df.filter(~should_append).select(*self.schema.names)
            self.replace_partitions(self._load(fragmented).unionByName(remaining_df))

    def replace_days(self, df: DataFrame, days: Iterable[date | None]) -> None:
        """Overwrite exactly ``days`` with the matching rows of ``df``. Days with no matching rows are cleared."""
        days = set(days)
        if not days:
            return
        existing_days = days & self.days()
        old_files = set(self.read(existing_days).inputFiles())
        self.replace_partitions(df.filter(build_day_filter(self.spec.day, days)))
        # Dynamic overwrite skips days with no rows; detect them by checking which old files remain.
        self.drop_days(
            {
                self.day_in(path)
                for path in old_files.intersection(
                    self.read(existing_days).inputFiles()
                )
            }
        )

    def drop_days(self, days: Iterable[date | None]) -> None:
        """Drop the partitions for ``days``, truncating them first so partition recovery cannot restore their data."""
        null_values = ", ".join(
            "NULL" for name in self.schema.names if name != self.spec.day
        )
        for day in days:
            partition_clause = f"PARTITION ({self.spec.day} = {quote_sql_string(str(day)) if day else 'NULL'})"
            self.spark.sql(
                f"INSERT OVERWRITE {self.name} {partition_clause} SELECT {null_values} WHERE false"
            )
            self.spark.sql(f"ALTER TABLE {self.name} DROP IF EXISTS {partition_clause}")

    def _arranged(self, df: DataFrame) -> DataFrame:
        """Cast columns to the table schema by name, then rebalance to merge small partitions and split large ones."""
        spec = self.spec
        if df.sparkSession is not self.spark:
            # A micro-batch has its own session, where AQE may be disabled. The union moves it to the table's session.
            df = self._load([]).unionByName(df.select(*self.schema.names))
        df = df.selectExpr(
            *(
                f"CAST({f.name} AS {f.dataType.simpleString()}) AS {f.name}"
                for f in self.schema
            )
        )
        if spec.buckets:
            bucket = pmod(F.hash(spec.sort_by[0]), lit(spec.buckets))
            return (
                df.withColumn("_bucket", bucket)
                .hint("rebalance", *spec.partition_by, "_bucket")
                .drop("_bucket")
            )
        df = df.hint("rebalance", *spec.partition_by)
        return (
            df.sortWithinPartitions(*spec.partition_by, *spec.sort_by)
            if spec.sort_by
            else df
        )

    def _partition_name(self) -> Column:
        values = (
            (name, fill_null(col(name).cast("string"), NULL_PARTITION))
            for name in self.spec.partition_by
        )
        return concat_ws(
            "/", *(concat(lit(f"{name}="), value) for name, value in values)
        )

    def _partitions(self, days: Iterable[date | None] | None = None) -> list[str]:
        """List partitions from the catalog. For subpartitioned tables, query only the requested days."""
        days = None if days is None else set(days)
        query_by_day = self.spec.subpartition and days is not None and None not in days
        clauses = (
            [f"PARTITION ({self.spec.day} = '{day}')" for day in days]
            if query_by_day
            else [""]
        )
        names = (
            row[0]
            for clause in clauses
            for row in self.spark.sql(f"SHOW PARTITIONS {self.name} {clause}").collect()
        )
        return [name for name in names if days is None or self.day_in(name) in days]

    def _existing(self, partitions: Collection[str]) -> set[str]:
        return set(partitions).intersection(
            self._partitions(map(self.day_in, partitions) if self.spec.day else None)
        )

    def _fragmented(self, partitions: Collection[str]) -> set[str]:
        """Return the ``partitions`` that need compaction. Files from the same write share a UUID in their names."""
        depth = len(self.spec.partition_by)
        files = (path.split("/") for path in self._load(partitions).inputFiles())
        writes = {
            (
                "/".join(path[-depth - 1 : -1]),
                re.sub(r"^part-\d+-(.{36}).*", r"\1", path[-1]),
            )
            for path in files
        }
        write_counts = Counter(partition for partition, _ in writes)
        return {
            partition
            for partition in partitions
            if write_counts[partition] >= MAX_WRITES_PER_PARTITION
        }

    def day_in(self, path: str) -> date | None:
        """Parse the partition date from a partition name or file path."""
        value = re.findall(rf"(?:^|/){self.spec.day}=([^/]+)", path)[-1]
        return None if value == NULL_PARTITION else date.fromisoformat(value)

    def _generation(self, pattern: str, step: int = 0) -> str:
        """Return the directory name ``step`` generations after the latest one matching ``pattern``."""
        latest_generation = max(
            (int(re.search(r"\d+", name)[0]) for name in self.folder.matching(pattern)),
            default=0,
        )
        return f"generation-{latest_generation + step:06d}"


class Warehouse:
    """A catalog database with all tables under one root directory. Assumes a single writer per table at a time."""

    def __init__(
        self, spark: SparkSession, root: str, database: str = "voltwarden"
    ) -> None:
        self.spark = spark
        self.root = Folder(spark, root).path
        self.database = database
        self._tables: dict[TableSpec, Table] = {}

    @classmethod
    def scratch(cls, spark: SparkSession, *specs: TableSpec) -> Warehouse:
        """Create a warehouse in shared scratch space with the given empty tables, for one-off builds."""
        return cls(
            spark, new_scratch_path(spark), f"voltwarden_{uuid.uuid4().hex}"
        ).create(*specs)

    def create(self, *specs: TableSpec) -> Warehouse:
        """Create the database and the given tables. This is idempotent and loads no data."""
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION {quote_sql_string(self.root)}"
        )
        location = unquote(self.spark.catalog.getDatabase(self.database).locationUri)
        if Folder(self.spark, location).path != self.root:
            raise ValueError(
                f"The database {self.database} already belongs to the warehouse at {location}."
            )
        for spec in specs:
            self[spec].create()
        return self

    def has(self, spec: TableSpec) -> bool:
        """Return whether any process has created the table under this root."""
        return bool(Folder(self.spark, self.root).matching(spec.name))

    def __getitem__(self, spec: TableSpec) -> Table:
        if spec not in self._tables:
            self._tables[spec] = Table(self, spec)
        return self._tables[spec]


def round_trip_table(spec: TableSpec, df: DataFrame) -> DataFrame:
    """Write ``df`` to a table in a scratch warehouse and read back its public columns."""
    table = Warehouse.scratch(df.sparkSession, spec)[spec]
    if spec.partition_by:
        table.replace_partitions(df)
    else:
        table.replace(df)
    return table.published()


def quote_sql_string(text: str) -> str:
    """Quote text as a Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
