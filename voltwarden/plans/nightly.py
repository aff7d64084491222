"""Orchestrate the nightly run, from raw inputs through dimensions, facts and summaries to the daily report."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from voltwarden.days import DayRange
from voltwarden.facts.cases import DELETED_ACCIDENTS
from voltwarden.facts.charging import LOGGED_CHARGING
from voltwarden.functions.columns import alias_columns
from voltwarden.operators.combine import union_by_name
from voltwarden.plans import refreshes
from voltwarden.plans.dimension_loads import DIMENSION_LOADS
from voltwarden.plans.fact_loads import FACT_LOADS, LINKED_FACT_LOADS
from voltwarden.plans.load import Load
from voltwarden.reports.daily_report import DAILY_REPORT
from voltwarden.session import run_concurrently
from voltwarden.sources.inputs import RawInputs
from voltwarden.sources.warehouse import TableSpec, Warehouse

log = logging.getLogger(__name__)

Steps = Mapping[TableSpec, Callable[[Load], None]]

# Dimensions, detailed facts, summaries, and the application layer.
LAYERS = ("DIM", "DWD", "DWS", "ADS")


def _build_refresh_steps(*summaries: refreshes.SummarySpec) -> Steps:
    return {summary.table: summary.refresh for summary in summaries}


# Each stage depends only on the output of earlier stages, so its tables can load concurrently.
STAGES: list[tuple[str, Steps]] = [
    ("DIM", DIMENSION_LOADS),
    ("DWD", FACT_LOADS),
    ("DWD", LINKED_FACT_LOADS),
    (
        "DWS",
        _build_refresh_steps(
            refreshes.VEHICLE_RUNNING,
            refreshes.BATTERY_HEALTH,
            refreshes.BATTERY_ABNORMAL,
            refreshes.VEHICLE_CHARGING,
            refreshes.STATION_OPERATION,
            refreshes.VEHICLE_ALARMS,
            refreshes.ALARM_RESPONSE,
            refreshes.COMPLAINT_HANDLING,
        ),
    ),
    ("DWS", _build_refresh_steps(refreshes.VEHICLE_BEHAVIOR)),
    ("DWS", _build_refresh_steps(refreshes.VEHICLE_TRAILING, refreshes.REGION_RUNNING)),
    ("ADS", {DAILY_REPORT: refreshes.refresh_report}),
]

# Opt-in summaries. Once a table has been created, every nightly run refreshes it.
OPTIONAL_SUMMARIES = _build_refresh_steps(refreshes.VEHICLE_SAFETY)


def create_tables(warehouse: Warehouse) -> Warehouse:
    """Create all tables of the nightly run. Existing tables and their data are left unchanged."""
    return warehouse.create(
        DELETED_ACCIDENTS,
        LOGGED_CHARGING,
        *(spec for _, steps in STAGES for spec in steps),
    )


def run_nightly(
    warehouse: Warehouse,
    raw: RawInputs,
    days: DayRange | date | None = None,
    stop_after: str = LAYERS[-1],
) -> None:
    """Load the data that arrived on ``days`` (default: yesterday). A range of any length runs as a single batch.

    The run stops at the first failure, or after the ``stop_after`` layer. Calling it again resumes with the
    remaining tables; rerunning a completed day is idempotent.
    """
    enabled_layers = LAYERS[: LAYERS.index(stop_after) + 1]
    load = Load.begin(warehouse, raw, DayRange.of(days), shares_samples=True)
    optional_steps = {
        spec: step for spec, step in OPTIONAL_SUMMARIES.items() if warehouse.has(spec)
    }
    warehouse.create(*optional_steps)

    def run_step(table_name: str, step: Callable[[Load], None]) -> None:
        if not load.journal.is_finished(table_name, load.days):
            step(load)
            load.journal.finish(table_name, load.days)
            log.info("Loaded %s for %s", table_name, load.days)

    for layer, steps in [*STAGES[:-1], ("DWS", optional_steps), STAGES[-1]]:
        if layer not in enabled_layers:
            return
        run_concurrently(
            warehouse.spark,
            [partial(run_step, spec.name, step) for spec, step in steps.items()],
        )
    load.journal.close()


def count_table_rows(warehouse: Warehouse) -> DataFrame:
    """Return the row count of each table in the nightly run."""
    return union_by_name(
        *(
            warehouse[spec]
            .read()
            .agg(
                *alias_columns(
                    table_name=lit(spec.name), layer=lit(layer), row_cnt=count("*")
                )
            )
            for layer, steps in STAGES
            for spec in steps
        )
    )
