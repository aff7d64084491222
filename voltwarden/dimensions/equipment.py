"""Equipment dimensions: battery packs, charging piles and stations, and fault codes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    format_string,
    lit,
    regexp_replace,
    substring,
    when,
)

from voltwarden.dimensions.regions import city_code, province_code
from voltwarden.functions.columns import (
    label,
    alias_columns,
    fill_unknown,
    all_not_null,
)
from voltwarden.operators.skew import skew_aware_join, force_shuffle_join
from voltwarden.sources.inputs import last_snapshot_day
from voltwarden.sources.warehouse import TableSpec

BATTERY_PACKS = TableSpec(
    "dim_battery_pack",
    "Each day's battery packs with supplier, cell chemistry and production date.",
    """pack_code string, dt date, vin string, supplier_name string, cell_model string, cell_count int,
    chemistry_system string, pack_capacity double, rated_voltage double, production_batch string,
    production_date string""",
    day="dt",
)

CHARGING_PILES = TableSpec(
    "dim_charging_pile",
    "Each day's charging piles with their station, operator and place.",
    """pile_id string, dt date, pile_name string, station_id string, station_name string, operator_name string,
    pile_type string, power_rating double, voltage_platform int, province string, city string, geo_location string""",
    day="dt",
)

FAULT_CODES = TableSpec(
    "dim_fault_code",
    "The current dictionary of fault codes.",
    """fault_sk string, dtc_code string, fault_name string, risk_level int, risk_level_desc string,
    system_source string, solution_guide string""",
)

# Charging operator display names, with a fallback for unmapped operators.
OPERATOR_NAMES = {"1001": "特来电", "1002": "国家电网"}
OTHER_OPERATOR = "其他"
CONNECTOR_TYPES = {1: "DC", 2: "AC"}

# Fault level display labels: ordinary, serious, fatal, unknown.
FAULT_LEVEL_LABELS = {1: "一般故障(L1)", 2: "严重故障(L2)", 3: "致命故障(L3)"}
UNKNOWN_FAULT_LEVEL = "未知"


def build_battery_pack_dim(packs: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Build the daily battery pack dimension. ``pack_capacity`` is null because no source provides it."""
    cell_model = col("cell_model")
    chemistry = (
        when(cell_model.contains("LFP"), "LFP")
        .when(cell_model.contains("NCM"), "NCM")
        .otherwise("Other")
    )
    batch_date = regexp_replace(
        substring("production_batch", 1, 8), r"(\d{4})(\d\d)(\d\d)", "$1-$2-$3"
    )
    return skew_aware_join(
        packs, suppliers.withColumnRenamed("code", "supplier_id"), ["supplier_id", "dt"]
    ).select(
        "dt",
        "vin",
        "cell_model",
        "cell_count",
        "rated_voltage",
        "production_batch",
        *alias_columns(
            pack_code="link_id",
            supplier_name=fill_unknown("supplier_name"),
            chemistry_system=chemistry,
            pack_capacity=lit(None).cast("double"),
            production_date=batch_date,
        ),
    )


def enrich_stations(stations: DataFrame) -> DataFrame:
    """Add ``operator_name`` and the ``province`` and ``city`` codes to station snapshots."""
    region_columns = alias_columns(
        province=province_code("region_code"), city=city_code("region_code")
    )
    return stations.select(
        "*",
        label("operator_id", OPERATOR_NAMES, OTHER_OPERATOR).alias("operator_name"),
        *region_columns,
    )


def build_charging_pile_dim(piles: DataFrame, stations: DataFrame) -> DataFrame:
    """Build the daily charging pile dimension, dropping piles with no matching station on the snapshot date."""
    return piles.join(
        force_shuffle_join(enrich_stations(stations)), ["station_id", "dt"]
    ).select(
        "pile_id",
        "dt",
        "station_id",
        "station_name",
        "operator_name",
        "province",
        "city",
        "power_rating",
        "voltage_platform",
        *alias_columns(
            pile_name="pile_id",
            pile_type=fill_unknown(label("connector_type", CONNECTOR_TYPES)),
            geo_location=when(
                all_not_null("lon", "lat"), format_string("%.6f,%.6f", "lon", "lat")
            ),
        ),
    )


def fault_codes(faults: DataFrame) -> DataFrame:
    """Build the fault code dimension from the latest snapshot, which excludes retired codes."""
    return faults.filter(col("dt") == last_snapshot_day(faults)).select(
        "risk_level",
        "solution_guide",
        *alias_columns(
            fault_sk="code",
            dtc_code="code",
            fault_name="description",
            risk_level_desc=label(
                "risk_level", FAULT_LEVEL_LABELS, UNKNOWN_FAULT_LEVEL
            ),
            system_source="system_module",
        ),
    )
