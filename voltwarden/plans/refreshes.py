"""Incrementally refresh the summaries and the report, recomputing only the days affected by a load."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from voltwarden.days import build_day_filter, expand_days
from voltwarden.dimensions.vehicles import with_vehicle
from voltwarden.facts.alarms import ALARMS
from voltwarden.facts.battery import CELLS
from voltwarden.facts.cases import ACCIDENTS, COMPLAINTS, WORKORDERS
from voltwarden.facts.charging import MONITOR, SESSIONS
from voltwarden.facts.driving import BEHAVIOR, RUNNING
from voltwarden.plans.load import Load
from voltwarden.plans.views import StoredViews, Views
from voltwarden.reports import fleet
from voltwarden.reports.daily_report import DAILY_REPORT, daily_report
from voltwarden.sources.inputs import RawInputs
from voltwarden.sources.warehouse import TableSpec, Warehouse
from voltwarden.summaries import battery, charging, driving, response

# Telemetry columns required to build each multi-fact output directly from raw inputs.
_COMMON_TELEMETRY_COLUMNS = ("vehicle_status", "speed", "odometer", "cell_volt_list")
_ENERGY_TELEMETRY_COLUMNS = ("total_voltage", "total_current", "soh")
_RISK_TELEMETRY_COLUMNS = (
    "probe_temp_list",
    "max_voltage_value",
    "max_temp_value",
    "min_temp_value",
    "fault_codes",
)
TRAILING_TELEMETRY_COLUMNS = (*_COMMON_TELEMETRY_COLUMNS, *_ENERGY_TELEMETRY_COLUMNS)
SAFETY_TELEMETRY_COLUMNS = (*_COMMON_TELEMETRY_COLUMNS, *_RISK_TELEMETRY_COLUMNS)
REPORT_TELEMETRY_COLUMNS = (
    *TRAILING_TELEMETRY_COLUMNS,
    *_RISK_TELEMETRY_COLUMNS,
    "soc",
    "charge_status",
    "charger_id",
    "alarm_level",
)


@dataclass(frozen=True)
class SummarySpec:
    """Define how a summary table is built and which days are invalidated by a change to its ``facts``.

    - ``vehicle_day`` is the date column used to join the vehicle dimension, if the summary needs it.
    - ``lookback`` is the number of preceding days that each row covers.
    - ``cumulative`` summaries track a backlog, so a change invalidates every later day.
    - ``dated_by_arrival`` summaries also depend on data that arrives on the same day, such as a snapshot.
    """

    table: TableSpec
    facts: tuple[TableSpec, ...]
    build: Callable[[Views], DataFrame]
    vehicle_day: str | None = None
    lookback: int = 0
    cumulative: bool = False
    dated_by_arrival: bool = False

    def rows(self, views: Views) -> DataFrame:
        """Build the summary rows for every day in ``views``."""
        summary_df = self.build(views)
        return (
            with_vehicle(summary_df, views.vehicles, self.vehicle_day)
            if self.vehicle_day
            else summary_df
        )

    def stale_days(self, load: Load) -> set[date]:
        """Return the days whose summary rows may be stale after ``load``."""
        days = expand_days(
            load.journal.touched(*(fact.name for fact in self.facts)),
            after=self.lookback,
        )
        if self.cumulative and days:
            days |= {
                day for day in load.warehouse[self.table].days() if day > min(days)
            }
        return days | set(load.days) if self.dated_by_arrival else days

    def refresh(self, load: Load) -> None:
        """Recompute the days invalidated by ``load``."""
        self.recompute(load.warehouse, load.known, self.stale_days(load))

    def recompute(self, warehouse: Warehouse, raw: RawInputs, days: set[date]) -> None:
        """Recompute ``days`` from the stored fact tables and overwrite only those partitions."""
        if days:
            warehouse[self.table].replace_days(
                self.rows(StoredViews(raw, warehouse, days, self.lookback)), days
            )


VEHICLE_RUNNING = SummarySpec(
    driving.RUNNING_DAILY,
    (RUNNING,),
    lambda views: driving.aggregate_running_daily(views.running),
    vehicle_day="stat_date",
)
BATTERY_HEALTH = SummarySpec(
    battery.HEALTH_DAILY,
    (CELLS,),
    lambda views: battery.aggregate_health_daily(views.cells_with_pack),
    vehicle_day="stat_date",
)
BATTERY_ABNORMAL = SummarySpec(
    battery.ABNORMAL_DAILY,
    (CELLS, ALARMS),
    lambda views: battery.aggregate_abnormal_daily(views.cells, views.alarms),
)
VEHICLE_CHARGING = SummarySpec(
    charging.CHARGING_DAILY,
    (SESSIONS, MONITOR),
    lambda views: charging.aggregate_charging_daily(views.sessions, views.monitor),
    vehicle_day="stat_date",
)
STATION_OPERATION = SummarySpec(
    charging.STATION_DAILY,
    (SESSIONS,),
    lambda views: charging.aggregate_station_daily(
        views.sessions, views.raw.master("station"), views.raw.master("pile")
    ),
    dated_by_arrival=True,
)
VEHICLE_ALARMS = SummarySpec(
    response.ALARM_DAILY,
    (ALARMS, WORKORDERS),
    lambda views: response.with_workorders_created(
        response.aggregate_alarms_daily(views.alarms), views.workorders
    ),
    vehicle_day="stat_date",
)
ALARM_RESPONSE = SummarySpec(
    response.RESPONSE_DAILY,
    (WORKORDERS,),
    lambda views: response.aggregate_response_daily(views.workorders),
    cumulative=True,
)
COMPLAINT_HANDLING = SummarySpec(
    response.COMPLAINT_DAILY,
    (COMPLAINTS,),
    lambda views: response.aggregate_complaints_daily(views.complaints),
    cumulative=True,
)
VEHICLE_BEHAVIOR = SummarySpec(
    driving.BEHAVIOR_DAILY,
    (BEHAVIOR, RUNNING),
    lambda views: driving.with_events_per_100km(
        driving.aggregate_behavior_daily(views.behavior), views.running_days
    ),
    vehicle_day="stat_date",
)
VEHICLE_TRAILING = SummarySpec(
    driving.RUNNING_TRAILING,
    (RUNNING, BEHAVIOR, CELLS),
    lambda views: driving.aggregate_running_trailing(
        views.running_days, views.behavior_days, views.health_days, views.report_days
    ),
    vehicle_day="last_active_date",
    lookback=driving.LOOKBACK_DAYS,
    dated_by_arrival=True,
)
REGION_RUNNING = SummarySpec(
    driving.REGION_DAILY,
    (RUNNING, BEHAVIOR, ACCIDENTS),
    lambda views: driving.aggregate_region_daily(
        views.road_days, views.vehicles, views.raw["admin_regions"]
    ),
)
VEHICLE_SAFETY = SummarySpec(
    driving.SAFETY_DAILY,
    (RUNNING, BEHAVIOR, CELLS, ALARMS, ACCIDENTS),
    lambda views: driving.build_safety_daily(
        views.running_days,
        views.behavior_days,
        views.health_days,
        views.alarm_days,
        views.accidents,
    ),
)

SUMMARIES = {
    summary.table.name: summary
    for summary in (
        VEHICLE_RUNNING,
        VEHICLE_BEHAVIOR,
        VEHICLE_TRAILING,
        REGION_RUNNING,
        VEHICLE_SAFETY,
        BATTERY_HEALTH,
        BATTERY_ABNORMAL,
        VEHICLE_CHARGING,
        STATION_OPERATION,
        VEHICLE_ALARMS,
        ALARM_RESPONSE,
        COMPLAINT_HANDLING,
    )
}


def build_daily_safety_report(views: Views, generated_at: datetime) -> DataFrame:
    """Build the daily safety report for every day in ``views``."""
    return daily_report(
        fleet.driving_figures(views.road_days),
        fleet.battery_figures(views.health_days),
        fleet.charging_figures(views.charging_days),
        fleet.alarm_figures(views.alarm_days, views.workorders),
        fleet.complaint_figures(views.complaints),
        generated_at=generated_at,
    )


def refresh_report(load: Load) -> None:
    """Overwrite the report table, recomputing the affected days and carrying over the rest."""
    table = load.warehouse[DAILY_REPORT]
    facts = (
        RUNNING,
        BEHAVIOR,
        CELLS,
        SESSIONS,
        MONITOR,
        ALARMS,
        WORKORDERS,
        COMPLAINTS,
        ACCIDENTS,
    )
    days = load.journal.touched(*(fact.name for fact in facts))
    is_stale = build_day_filter("stat_date", days)
    recomputed_df = build_daily_safety_report(
        StoredViews(load.known, load.warehouse, days), load.started_at
    ).filter(is_stale)
    unchanged_df = (
        table.read()
        .filter(~is_stale)
        .withColumn("report_generate_time", lit(load.started_at))
    )
    table.replace(unchanged_df.unionByName(recomputed_df.select(*unchanged_df.columns)))
