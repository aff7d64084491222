"""Named dimensions, facts and summaries, either derived from raw inputs or read from the warehouse.

Summaries and reports are written against these views. The same definition therefore serves both ad hoc queries over
raw files, where Spark prunes unused columns, and the nightly refresh over stored facts.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_max, array_min, col, raise_error, when

from voltwarden.days import DayRange, build_day_filter, expand_days
from voltwarden.dimensions.users import USERS, build_user_history
from voltwarden.dimensions.vehicles import (
    VEHICLES,
    build_vehicle_history,
    drop_vehicle_columns,
)
from voltwarden.facts import alarms, battery, cases, charging, driving
from voltwarden.facts.samples import (
    SAMPLE_KEY,
    SAMPLE_VERSION_COLUMNS,
    deduplicate_reports,
)
from voltwarden.functions.columns import is_non_empty
from voltwarden.operators.versions import drop_tombstones
from voltwarden.session import stash
from voltwarden.sources.inputs import RawInputs
from voltwarden.sources.warehouse import TableSpec, Warehouse
from voltwarden.summaries.battery import HEALTH_DAILY, aggregate_health_daily
from voltwarden.summaries.charging import CHARGING_DAILY, aggregate_charging_daily
from voltwarden.summaries.driving import (
    BEHAVIOR_DAILY,
    RUNNING_DAILY,
    aggregate_behavior_daily,
    road_days,
    aggregate_running_daily,
)
from voltwarden.summaries.response import ALARM_DAILY, aggregate_alarms_daily


class Views:
    """Lazy views over raw inputs. Vehicle attributes are joined later, at the coarsest grain that needs them."""

    def __init__(self, raw: RawInputs) -> None:
        self.raw = raw

    @cached_property
    def telemetry(self) -> DataFrame:
        return self.raw["telemetry"]

    @cached_property
    def vehicles(self) -> DataFrame:
        return build_vehicle_history(self.raw)

    @cached_property
    def users(self) -> DataFrame:
        return build_user_history(self.raw.master("user"))

    @cached_property
    def running(self) -> DataFrame:
        return driving.running_samples(self.telemetry)

    @cached_property
    def behavior(self) -> DataFrame:
        return driving.build_behavior_events(self.raw["risk_events"])

    @cached_property
    def cells(self) -> DataFrame:
        return drop_tombstones(battery.cell_samples(self.telemetry))

    @cached_property
    def cells_with_pack(self) -> DataFrame:
        return battery.with_pack(self.cells, self.raw.master("pack"))

    @cached_property
    def sessions(self) -> DataFrame:
        return charging.get_current_sessions(self.raw["charge_sessions"])

    @cached_property
    def monitor(self) -> DataFrame:
        samples = drop_tombstones(charging.charging_samples(self.telemetry))
        return charging.with_session(
            samples,
            self.sessions,
            calendar=self.telemetry.filter("charger_id IS NOT NULL"),
        )

    @cached_property
    def bare_alarms(self) -> DataFrame:
        """Alarms without the fault dictionary join."""
        return drop_tombstones(alarms.alarm_rows(self.telemetry))

    @cached_property
    def alarms(self) -> DataFrame:
        return alarms.with_fault_details(self.bare_alarms, self.raw.master("fault"))

    @cached_property
    def workorders(self) -> DataFrame:
        return cases.get_current_workorders(self.raw["change_log"])

    @cached_property
    def complaints(self) -> DataFrame:
        return cases.get_current_complaints(self.raw["change_log"])

    @cached_property
    def accidents(self) -> DataFrame:
        return drop_tombstones(
            cases.get_latest_accident_changes(self.raw["change_log"])
        )

    @cached_property
    def running_days(self) -> DataFrame:
        return aggregate_running_daily(self.running)

    @cached_property
    def behavior_days(self) -> DataFrame:
        return aggregate_behavior_daily(self.behavior)

    @cached_property
    def health_days(self) -> DataFrame:
        return aggregate_health_daily(self.cells)

    @cached_property
    def charging_days(self) -> DataFrame:
        return aggregate_charging_daily(self.sessions, self.monitor)

    @cached_property
    def alarm_days(self) -> DataFrame:
        return aggregate_alarms_daily(self.alarms)

    @cached_property
    def road_days(self) -> DataFrame:
        return road_days(self.running_days, self.behavior_days, self.accidents)

    @cached_property
    def report_days(self) -> DataFrame:
        """Telemetry arrival dates, which are the dates that rolling metrics are reported for."""
        return self.raw.telemetry_days().withColumnRenamed("dt", "stat_date")


class SharedViews(Views):
    """Views that deduplicate telemetry once and reuse it, for queries that need several telemetry facts.

    Only the measurement columns in ``readings`` are shuffled and stored; a query that needs any other one fails.
    No summary uses individual cell voltages, so that large array is reduced to its min and max before the shuffle.
    """

    def __init__(self, raw: RawInputs, readings: Iterable[str]) -> None:
        super().__init__(raw)
        self.shared_columns = [*SAMPLE_KEY, *SAMPLE_VERSION_COLUMNS, "dt", *readings]

    @cached_property
    def telemetry(self) -> DataFrame:
        reports = self.raw["telemetry"]
        cell_voltages = col("cell_volt_list")
        min_max = when(
            is_non_empty(cell_voltages),
            array(array_min(cell_voltages), array_max(cell_voltages)),
        )
        deduplicated = stash(
            deduplicate_reports(
                reports.withColumn("cell_volt_list", min_max).select(
                    self.shared_columns
                )
            )
        )
        # The facts reference every column. Spark prunes these placeholders along with any unused metrics.
        placeholders = {
            field.name: raise_error(
                f"{field.name} is not among the shared readings."
            ).cast(field.dataType)
            for field in reports.schema
            if field.name not in self.shared_columns
        }
        return deduplicated.withColumns(placeholders)

    @cached_property
    def cells(self) -> DataFrame:
        return drop_tombstones(battery.cell_samples(self.telemetry)).drop(
            "cell_voltages", "avg_cell_voltage"
        )


def _stored(spec: TableSpec, whole: bool = False) -> property:
    def read(views: StoredViews) -> DataFrame:
        return drop_vehicle_columns(
            views.warehouse[spec].read(None if whole else views.source_days)
        )

    return property(read)


class StoredViews(Views):
    """Views backed by warehouse tables, reading only the partitions needed to compute results for ``days``.

    Sessions, work orders and complaints are read in full, because an old record can affect any later date. Where
    it cannot, Spark pushes the caller's date filter down and prunes their partitions.
    """

    def __init__(
        self, raw: RawInputs, warehouse: Warehouse, days: set[date], lookback: int = 0
    ) -> None:
        super().__init__(raw)
        self.warehouse = warehouse
        self.days = days
        self.source_days = expand_days(days, before=lookback)

    running = _stored(driving.RUNNING)
    behavior = _stored(driving.BEHAVIOR)
    cells = cells_with_pack = _stored(battery.CELLS)
    alarms = bare_alarms = _stored(alarms.ALARMS)
    accidents = _stored(cases.ACCIDENTS)
    sessions = _stored(charging.SESSIONS, whole=True)
    workorders = _stored(cases.WORKORDERS, whole=True)
    complaints = _stored(cases.COMPLAINTS, whole=True)
    running_days = _stored(RUNNING_DAILY)
    behavior_days = _stored(BEHAVIOR_DAILY)
    health_days = _stored(HEALTH_DAILY)
    charging_days = _stored(CHARGING_DAILY)
    alarm_days = _stored(ALARM_DAILY)

    @property
    def vehicles(self) -> DataFrame:
        return self.warehouse[VEHICLES].read()

    @property
    def users(self) -> DataFrame:
        return self.warehouse[USERS].read()

    @property
    def monitor(self) -> DataFrame:
        """Charging samples from the first source day on; a session's samples can fall on any later day, never earlier."""
        table = self.warehouse[charging.MONITOR]
        first_day = min(self.source_days, default=date.max)
        return drop_vehicle_columns(
            table.read(day for day in table.days() if day >= first_day)
        )

    @property
    def report_days(self) -> DataFrame:
        available_days = {
            day for day in self.days if self.raw.days is None or day in self.raw.days
        }
        day_range = DayRange(min(self.days), max(self.days))
        return Views(self.raw.arrived(day_range)).report_days.filter(
            build_day_filter("stat_date", available_days)
        )
