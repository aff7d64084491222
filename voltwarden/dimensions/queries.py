"""Entry points that build one dimension from a directory of raw inputs and return the stored table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from voltwarden.days import DayRange
from voltwarden.dimensions.equipment import BATTERY_PACKS, CHARGING_PILES, FAULT_CODES
from voltwarden.dimensions.regions import REGIONS
from voltwarden.dimensions.users import USERS, build_initial_users, mask_users
from voltwarden.dimensions.vehicles import VEHICLES
from voltwarden.plans.dimension_loads import DIMENSION_LOADS
from voltwarden.plans.rebuild import backfill_and_merge, run_steps
from voltwarden.sources.inputs import RawInputs
from voltwarden.sources.warehouse import TableSpec, Warehouse, round_trip_table


def _load_dimension(
    spec: TableSpec, raw: RawInputs, days: DayRange | None
) -> DataFrame:
    warehouse = Warehouse.scratch(raw.spark, spec)
    run_steps(warehouse, raw, days, DIMENSION_LOADS[spec])
    return warehouse[spec].published()


def _load_history(spec: TableSpec, raw: RawInputs, source: str) -> DataFrame:
    warehouse = Warehouse.scratch(raw.spark, spec)
    backfill_and_merge(warehouse, raw, raw.arrival_range(source), DIMENSION_LOADS[spec])
    return warehouse[spec].published()


def dim_vehicle_initial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the initial vehicle load: one current version per vehicle, with model, owner and SIM card."""
    raw = RawInputs(spark, data_dir)
    snapshot_range = raw.arrival_range("vehicle_master")
    return _load_dimension(
        VEHICLES, raw, snapshot_range and DayRange.of(snapshot_range.first)
    )


def dim_vehicle_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full SCD Type 2 vehicle history, tracking changes to plate, owner and SIM card."""
    return _load_history(VEHICLES, RawInputs(spark, data_dir), "vehicle_master")


def dim_user_initial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return users from the first snapshot, with masked names, gender labels and coarse age bands."""
    return round_trip_table(
        USERS, build_initial_users(RawInputs(spark, data_dir).master("user"))
    )


def dim_user_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full SCD Type 2 user history, tracking changes to age, gender, license and city."""
    return _load_history(USERS, RawInputs(spark, data_dir), "user_master")


def dim_battery_pack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily battery pack snapshots with supplier, chemistry and production date."""
    raw = RawInputs(spark, data_dir)
    return _load_dimension(BATTERY_PACKS, raw, raw.arrival_range("vehicle_links"))


def dim_charging_pile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily charging pile snapshots with station, operator and location."""
    raw = RawInputs(spark, data_dir)
    return _load_dimension(CHARGING_PILES, raw, raw.arrival_range("charge_piles"))


def dim_fault_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current fault codes with risk level labels."""
    raw = RawInputs(spark, data_dir)
    return _load_dimension(FAULT_CODES, raw, raw.arrival_range("code_books"))


def dim_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the province, city and district hierarchy, flattened to one row per leaf region."""
    return _load_dimension(REGIONS, RawInputs(spark, data_dir), days=None)


def mask_user_pii(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all user snapshots with names, phone numbers and ID numbers masked."""
    return mask_users(RawInputs(spark, data_dir).master("user"))
