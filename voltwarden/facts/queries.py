"""Entry points that each build a fact table from a raw input directory and return the stored table.

Each runs the nightly load step twice: once to backfill, and once to merge the last arrival date incrementally.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from voltwarden.dimensions.vehicles import VEHICLES, build_vehicle_history
from voltwarden.facts.alarms import ALARMS
from voltwarden.facts.battery import CELLS, EXTREMES
from voltwarden.facts.cases import ACCIDENTS, COMPLAINTS, DELETED_ACCIDENTS, WORKORDERS
from voltwarden.facts.charging import MONITOR, SESSIONS
from voltwarden.facts.driving import BEHAVIOR, RUNNING
from voltwarden.plans.fact_loads import FACT_LOADS, LINKED_FACT_LOADS
from voltwarden.plans.rebuild import backfill_and_merge
from voltwarden.sources.inputs import RawInputs
from voltwarden.sources.warehouse import TableSpec, Warehouse


def _load_fact_tables(
    spark: SparkSession, data_dir: str, sources: list[str], *tables: TableSpec
) -> DataFrame:
    """Load ``tables`` in order for all arrival dates in ``sources`` and return the last table."""
    raw_inputs = RawInputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark, VEHICLES, *tables)
    warehouse[VEHICLES].replace(build_vehicle_history(raw_inputs))
    loads = FACT_LOADS | LINKED_FACT_LOADS
    backfill_and_merge(
        warehouse,
        raw_inputs,
        raw_inputs.arrival_range(*sources),
        *(loads[table] for table in tables if table in loads),
    )
    return warehouse[tables[-1]].published()


def fact_running(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return decoded telemetry with data quality flags and vehicle attributes as of the collection date."""
    return _load_fact_tables(spark, data_dir, ["telemetry"], RUNNING)


def fact_behavior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return risky driving events with IDs, labels and risk levels."""
    return _load_fact_tables(spark, data_dir, ["risk_events"], BEHAVIOR)


def fact_battery_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return decoded cell voltages and probe temperatures, flagged for pack imbalance and overheating."""
    return _load_fact_tables(spark, data_dir, ["telemetry"], CELLS)


def fact_battery_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each battery's reported min/max readings, flagged for thermal and consistency risk."""
    return _load_fact_tables(spark, data_dir, ["telemetry"], EXTREMES)


def fact_charge_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current state of each charging session, with durations, energy and mean power."""
    return _load_fact_tables(spark, data_dir, ["charge_sessions"], SESSIONS)


def fact_charge_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return charging samples joined to their sessions, with temperature and current flags."""
    return _load_fact_tables(
        spark, data_dir, ["telemetry", "charge_sessions"], SESSIONS, MONITOR
    )


def fact_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per reported fault code, with its description and the vehicle state."""
    return _load_fact_tables(spark, data_dir, ["telemetry"], ALARMS)


def fact_workorders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current state of each alarm work order, with milestones and response times."""
    return _load_fact_tables(spark, data_dir, ["change_log"], WORKORDERS)


def fact_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current state of each safety complaint, with milestones and handling times."""
    return _load_fact_tables(spark, data_dir, ["change_log"], COMPLAINTS)


def fact_accidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return non-deleted accident reports with severity, location and vehicle attributes as of the accident date."""
    return _load_fact_tables(
        spark, data_dir, ["change_log"], DELETED_ACCIDENTS, ACCIDENTS
    )
