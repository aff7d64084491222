"""Entry points that read, ingest and audit the raw inputs in a data directory."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from voltwarden.days import DayRange, get_day_range
from voltwarden.session import new_scratch_path
from voltwarden.sources import changes, conversion, landing, logs, snapshots
from voltwarden.sources.inputs import MASTERS, RawInputs
from voltwarden.sources.warehouse import Warehouse

AUDIT_INSTANTS = (
    datetime(2024, 3, 1, tzinfo=UTC),
    datetime(2024, 3, 15, tzinfo=UTC),
    datetime(2024, 4, 1, tzinfo=UTC),
)


def flatten_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten nested vehicle reports, combining the cell readings of all subsystems into one array."""
    return logs.parse_flat_telemetry(RawInputs(spark, data_dir)["log_lines"])


def encode_logged_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert logged vehicle reports to the warehouse's flat encoding, enriched with the connected charging pile."""
    raw = RawInputs(spark, data_dir)
    converted = RawInputs(spark, new_scratch_path(spark))
    conversion.convert_logs(raw["log_lines"], raw["charge_events"], converted.folder)
    return converted["telemetry"].drop(*conversion.UNLOGGED_TELEMETRY_COLUMNS)


def scan_system_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read terminal login, logout and error events as one typed table."""
    return logs.parse_system_events(RawInputs(spark, data_dir)["log_lines"])


def scan_risk_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read logged risk events with normalized type names and durations in seconds."""
    return logs.parse_risk_reports(RawInputs(spark, data_dir)["log_lines"])


def scan_charge_settlements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read logged charging settlements with their duration and status."""
    return logs.parse_charge_settlements(RawInputs(spark, data_dir)["log_lines"])


def scan_app_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read app feedback with its full text, media URLs and location."""
    return logs.app_feedback(RawInputs(spark, data_dir)["log_lines"])


def quarantine_malformed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate log lines and return the quarantined ones with their rejection reasons."""
    root = new_scratch_path(spark)
    landing.validate_and_route_lines(RawInputs(spark, data_dir)["log_lines"], root)
    return landing.read_quarantined_lines(spark, root)


def load_raw_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write logs to daily and hourly partitions, register them with the raw tables, and audit every partition."""
    lines = RawInputs(spark, data_dir)["log_lines"]
    warehouse = Warehouse.scratch(spark)
    tables = landing.RawLogTables(warehouse, f"{warehouse.root}/logs").create()
    landing.write_log_partitions(lines, tables.root.path)
    days = get_day_range(landing.with_arrival_partitions(lines), "dt")
    if days is None:
        return tables.audit(DayRange.of(None)).filter(lit(False))
    tables.load(days)
    return tables.audit(days)


def load_master_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every snapshot of the twelve master tables and count the IDs added and removed each day."""
    raw = RawInputs(spark, data_dir)
    warehouse = snapshots.create_snapshot_tables(Warehouse.scratch(spark))
    snapshots.load_snapshots(
        warehouse,
        raw,
        raw.arrival_range(*{master.source for master in MASTERS.values()}),
    )
    return snapshots.compute_snapshot_churn(warehouse)


def cdc_state_at(
    spark: SparkSession, data_dir: str, instants: Sequence[datetime] = AUDIT_INSTANTS
) -> DataFrame:
    """Reconstruct the four business tables from the CDC feed as of the given timestamps."""
    return changes.get_state_as_of(RawInputs(spark, data_dir)["change_log"], instants)


def cdc_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each source table's payload fields and value types, and when they were first seen."""
    return changes.profile_schema_drift(RawInputs(spark, data_dir)["change_log"])
