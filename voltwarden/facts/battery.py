"""Battery fact tables: cell-level readings and the extremes reported by the battery management system."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, array_min, col, max_by

from voltwarden.facts.samples import (
    SAMPLE_KEY,
    SAMPLE_LINEAGE_SCHEMA,
    SAMPLE_VERSION_COLUMNS,
    build_samples,
)
from voltwarden.functions import units
from voltwarden.functions.columns import (
    to_flag,
    is_non_empty,
    alias_columns,
    fill_null,
    all_not_null,
)
from voltwarden.operators.history import (
    join_daily_snapshot,
    join_slowly_changing_snapshot,
)
from voltwarden.operators.skew import Salting
from voltwarden.sources.warehouse import TableSpec

CELLS = TableSpec(
    "fact_battery_cells",
    "Cell voltages and probe temperatures at each report, with their spreads.",
    """vin string, vehicle_sk string, battery_pack_code string, battery_type string, cell_count int,
    collect_time timestamp, collect_date date, cell_voltages array<double>, cell_temps array<double>,
    max_cell_voltage double, min_cell_voltage double, voltage_diff double, avg_cell_voltage double,
    max_cell_temp double, min_cell_temp double, temp_diff double, avg_temp double, pack_voltage double,
    pack_current double, soc double, soh double, is_voltage_abnormal int, is_temp_abnormal int, etl_date date""",
    internal=f"is_thermal_risk int, is_consistency_risk int, {SAMPLE_LINEAGE_SCHEMA}",
    day="collect_date",
    key=SAMPLE_KEY,
    version=SAMPLE_VERSION_COLUMNS,
    sort_by=("vin", "collect_time"),
    buckets=16,
)

EXTREMES = TableSpec(
    "fact_battery_extremes",
    "The highest and lowest cell voltage and temperature at each report, and where they were measured.",
    """vin string, vehicle_sk string, collect_time timestamp, collect_date date, max_voltage_system_no int,
    max_voltage_cell_no int, max_voltage_value double, min_voltage_system_no int, min_voltage_cell_no int,
    min_voltage_value double, voltage_diff double, max_temp_system_no int, max_temp_probe_no int,
    max_temp_value double, min_temp_system_no int, min_temp_probe_no int, min_temp_value double, temp_diff double,
    pack_voltage double, pack_current double, soc double, is_thermal_risk int, is_consistency_risk int,
    etl_date date""",
    internal=SAMPLE_LINEAGE_SCHEMA,
    day="collect_date",
    key=SAMPLE_KEY,
    version=SAMPLE_VERSION_COLUMNS,
    sort_by=("vin", "collect_time"),
)

# Thresholds in volts and degrees Celsius. Only readings strictly above a threshold are flagged.
ABNORMAL_VOLTAGE_SPREAD = 0.1
ABNORMAL_TEMP = 55
ABNORMAL_TEMP_SPREAD = 10
RISKY_VOLTAGE_SPREAD = 0.15
RISKY_TEMP = 60
RISKY_TEMP_SPREAD = 15


def reported_max_temp() -> Column:
    """Return a raw report's maximum temperature in degrees Celsius."""
    return units.celsius("max_temp_value")


def reported_temp_spread() -> Column:
    """Return a raw report's temperature spread (max - min) in degrees Celsius."""
    return units.celsius.spread("max_temp_value", "min_temp_value")


def reported_voltage_spread() -> Column:
    """Return a raw report's cell voltage spread (max - min) in volts."""
    return units.cell_volts.spread("max_voltage_value", "min_voltage_value")


def reported_spread_millivolts() -> Column:
    """Return a raw report's cell voltage spread (max - min) in integer millivolts."""
    return col("max_voltage_value").cast("bigint") - col("min_voltage_value")


def has_thermal_risk() -> Column:
    """Check whether a raw report's maximum temperature or spread indicates thermal runaway risk. Never null."""
    return fill_null(
        (reported_max_temp() > RISKY_TEMP)
        | (reported_temp_spread() > RISKY_TEMP_SPREAD),
        False,
    )


def _build_pack_state_columns() -> dict[str, Column]:
    """Build the columns shared by both battery fact tables. Risk flags require a non-null maximum voltage."""
    return {
        "pack_voltage": units.volts("pack_voltage"),
        "pack_current": units.amperes("pack_current"),
        "soc": units.percentage("soc"),
        "is_thermal_risk": to_flag(
            all_not_null("max_voltage_value") & has_thermal_risk()
        ),
        "is_consistency_risk": to_flag(
            reported_voltage_spread() > RISKY_VOLTAGE_SPREAD
        ),
    }


def cell_samples(telemetry: DataFrame) -> DataFrame:
    """Aggregate each sample's cell arrays without exploding them. Samples without cell voltages become tombstones.

    Includes the two risk flags from the reported extremes so that summaries need not join both fact tables.
    """
    raw_max_voltage = array_max("cell_volt_list")
    raw_min_voltage = array_min("cell_volt_list")
    raw_max_temp = array_max("probe_temp_list")
    raw_min_temp = array_min("probe_temp_list")
    samples = build_samples(
        telemetry,
        "cell_volt_list",
        "probe_temp_list",
        is_removed=~is_non_empty("cell_volt_list"),
        max_cell_voltage=units.cell_volts(raw_max_voltage),
        min_cell_voltage=units.cell_volts(raw_min_voltage),
        voltage_diff=units.cell_volts.spread(raw_max_voltage, raw_min_voltage),
        max_cell_temp=units.celsius(raw_max_temp),
        min_cell_temp=units.celsius(raw_min_temp),
        temp_diff=units.celsius.spread(raw_max_temp, raw_min_temp),
        soh=units.percentage("soh"),
        **_build_pack_state_columns(),
    )
    is_temp_abnormal = (col("max_cell_temp") > ABNORMAL_TEMP) | (
        col("temp_diff") > ABNORMAL_TEMP_SPREAD
    )
    return samples.select(
        "*",
        *alias_columns(
            cell_voltages=units.cell_volts.each("cell_volt_list"),
            cell_temps=units.celsius.each("probe_temp_list"),
            avg_cell_voltage=units.cell_volts.mean("cell_volt_list"),
            avg_temp=units.celsius.mean("probe_temp_list"),
            is_voltage_abnormal=to_flag(col("voltage_diff") > ABNORMAL_VOLTAGE_SPREAD),
            is_temp_abnormal=to_flag(is_temp_abnormal),
        ),
    ).drop("cell_volt_list", "probe_temp_list")


def with_pack(
    cells: DataFrame, packs: DataFrame, salting: Salting | None = None
) -> DataFrame:
    """Join the battery pack installed on each sample's arrival date, breaking ties by highest pack code."""
    installed_packs = packs.groupBy("vin", "dt").agg(
        *alias_columns(
            battery_pack_code=F.max("link_id"),
            cell_count=max_by("cell_count", "link_id"),
        )
    )
    return (
        join_slowly_changing_snapshot(cells, installed_packs, "vin", salting)
        if salting
        else join_daily_snapshot(cells, installed_packs, "vin")
    )


def extreme_samples(telemetry: DataFrame) -> DataFrame:
    """Decode each sample's reported extremes. Samples with a null maximum voltage become tombstones."""
    return build_samples(
        telemetry,
        "max_voltage_system_no",
        "max_voltage_cell_no",
        "min_voltage_system_no",
        "min_voltage_cell_no",
        "max_temp_system_no",
        "max_temp_probe_no",
        "min_temp_system_no",
        "min_temp_probe_no",
        is_removed=col("max_voltage_value").isNull(),
        max_voltage_value=units.cell_volts("max_voltage_value"),
        min_voltage_value=units.cell_volts("min_voltage_value"),
        voltage_diff=reported_voltage_spread(),
        max_temp_value=reported_max_temp(),
        min_temp_value=units.celsius("min_temp_value"),
        temp_diff=reported_temp_spread(),
        **_build_pack_state_columns(),
    )
