"""The persisted raw layer and the inputs that the nightly run reads from it.

Log shippers write gzip text, partitioned by arrival date, to ``logs`` and ``envelopes`` under the layer's root.
Master snapshots, charging pile events and regions are stored as tables alongside them.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import date
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    lit,
    pmod,
    shiftleft,
    timestamp_seconds,
    unix_date,
    xxhash64,
)

from voltwarden.days import DayRange
from voltwarden.functions.columns import alias_columns, fill_null
from voltwarden.functions.times import HOUR
from voltwarden.session import run_concurrently
from voltwarden.sources import snapshots
from voltwarden.sources.conversion import CONVERSIONS
from voltwarden.sources.envelopes import ChangeLogs
from voltwarden.sources.inputs import SCHEMAS, RawInputs
from voltwarden.sources.landing import HOURLY_TOPIC, RawLogTables
from voltwarden.sources.warehouse import TableSpec, Warehouse

CHARGE_EVENTS = TableSpec(
    "raw_charge_events",
    "What piles reported, by arrival.",
    SCHEMAS["charge_events"],
    day="dt",
)
ADMIN_REGIONS = TableSpec(
    "raw_admin_regions", "Provinces, cities and districts.", SCHEMAS["admin_regions"]
)

# Source log topic for each flat input table.
TOPICS = {
    "telemetry": HOURLY_TOPIC,
    "risk_events": "safety_risk",
    "charge_sessions": "charging_session",
}

# Log partitions do not store line offsets, so lines within an hour are ordered by a hash of this many bits.
POSITION_BITS = 36


class RawLayer:
    """The raw tables of one warehouse. Downstream tables may share the same warehouse."""

    def __init__(self, warehouse: Warehouse) -> None:
        self.warehouse = warehouse
        self.logs = RawLogTables(warehouse, f"{warehouse.root}/logs")
        self.envelope_root = f"{warehouse.root}/envelopes"
        self.changes = ChangeLogs(warehouse.spark, f"{warehouse.root}/changes")

    def create(self) -> RawLayer:
        """Create any missing tables and register the data already in their directories."""
        self.logs.create(adopt=True)
        snapshots.create_snapshot_tables(self.warehouse).create(
            CHARGE_EVENTS, ADMIN_REGIONS
        )
        return self

    def store_tables(self, raw: RawInputs, days: DayRange) -> None:
        """Store the master snapshots and charging pile events for ``days``, which arrive as tables rather than logs."""
        snapshots.load_snapshots(self.warehouse, raw, days)
        self.warehouse[CHARGE_EVENTS].replace_days(
            raw.arrived(days)["charge_events"], days
        )

    def take_in(self, days: DayRange | date | None = None) -> None:
        """Register the log partitions and parse the CDC envelopes for ``days`` (default: yesterday)."""
        jobs = [
            lambda: self.logs.load(days),
            lambda: self.changes.load(self.envelope_root, days),
        ]
        run_concurrently(self.warehouse.spark, jobs)

    def inputs(self) -> RawInputs:
        """Expose this layer as ``RawInputs`` for downstream loads."""
        return _LayerInputs(self.warehouse.spark, self.warehouse.root, layer=self)


@dataclass(frozen=True)
class _LayerInputs(RawInputs):
    layer: RawLayer = field(kw_only=True)

    telemetry_names_charger: ClassVar[bool] = False
    telemetry_is_columnar: ClassVar[bool] = False

    def __getitem__(self, name: str) -> DataFrame:
        if name in TOPICS:
            return CONVERSIONS[name](self._lines(TOPICS[name]))
        if name == "change_log":
            return self.layer.changes.read(self.days)
        return self._stored(
            {"charge_events": CHARGE_EVENTS, "admin_regions": ADMIN_REGIONS}[name]
        )

    def master(self, name: str) -> DataFrame:
        return self._stored(snapshots.snapshot_table(name))

    def telemetry_days(self) -> DataFrame:
        return self._on_own_days(self.layer.logs.attached_days(HOURLY_TOPIC))

    def _stored(self, spec: TableSpec) -> DataFrame:
        table = self.layer.warehouse[spec]
        return table.read(
            [day for day in table.days() if day in self.days]
            if self.days and spec.day
            else None
        )

    def _on_own_days(self, df: DataFrame) -> DataFrame:
        return (
            df.filter(f"dt BETWEEN DATE'{self.days.first}' AND DATE'{self.days.last}'")
            if self.days
            else df
        )

    def _lines(self, topic: str) -> DataFrame:
        """Read a log's registered partitions, using the start of each partition's hour or day as the arrival time."""
        epoch_hour = unix_date("dt").cast("bigint") * 24 + fill_null(
            col("hr").try_cast("int"), 0
        )
        log_id = shiftleft(epoch_hour, POSITION_BITS) + pmod(
            xxhash64("line"), lit(1 << POSITION_BITS)
        )
        metadata_columns = alias_columns(
            log_id=log_id,
            topic=lit(topic),
            arrival_time=timestamp_seconds(epoch_hour * HOUR),
        )
        return self._on_own_days(self.layer.logs.read(topic)).select(
            "line", *metadata_columns
        )
