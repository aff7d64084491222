"""Vehicle dimension: SCD Type 2 history of each vehicle with its model, owner and SIM card."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from voltwarden.dimensions.regions import city_code, province_code
from voltwarden.functions.columns import (
    UNKNOWN_KEY,
    hash_key,
    alias_columns,
    fill_null,
    all_not_null,
)
from voltwarden.operators.history import build_history, extend_history, join_version
from voltwarden.operators.skew import (
    UNSALTED,
    Salting,
    skew_aware_join,
    force_shuffle_join,
)
from voltwarden.operators.versions import latest
from voltwarden.sources.inputs import RawInputs, first_snapshot_day
from voltwarden.sources.warehouse import TableSpec

VEHICLES = TableSpec(
    "dim_vehicle_daily",
    "Versions of each vehicle; a new one opens when its plate, owner or SIM card changes.",
    """vehicle_sk string, vin string, plate_no string, production_date string, sales_date string, color string,
    region_name string, model_name string, series_name string, vehicle_type string, power_type string,
    battery_type string, nedc_range int, owner_id string, is_valid_owner int, iccid string, sim_operator string,
    start_date date, end_date date""",
    internal="snapshot_date date",
)

# Vehicles in the first snapshot are backdated to this date so that earlier facts still join to them.
HISTORY_START = date(2020, 1, 1)
VEHICLE_TYPE = "Passenger Car"
OWNER_RELATION = 1


def _get_tracked_columns() -> list[Column]:
    return [fill_null(name, "") for name in ("plate_no", "owner_id", "iccid")]


def _with_surrogate_key(versions: DataFrame) -> DataFrame:
    return versions.withColumn("vehicle_sk", hash_key("vin", "start_date"))


def build_vehicle_snapshots(raw: RawInputs) -> DataFrame:
    """Build one denormalized row per vehicle and snapshot date (``start_date``) with the latest owner and SIM card."""
    valid_owners = raw.master("owner").filter(
        all_not_null("vin")
        & (col("relation_type") == OWNER_RELATION)
        & (col("is_valid") == 1)
    )
    owners = latest(valid_owners, ["vin", "dt"], ["bind_time", "link_id"]).select(
        "vin", "dt", *alias_columns(owner_id="user_id", is_valid_owner=lit(1))
    )
    sim_cards = latest(
        raw.master("sim").filter(all_not_null("vin")),
        ["vin", "dt"],
        ["active_date", "link_id"],
    ).select("vin", "dt", col("link_id").alias("iccid"), "sim_operator")
    models = raw.master("model").withColumnRenamed("code", "model_id")
    return (
        skew_aware_join(raw.master("vehicle"), models, ["model_id", "dt"])
        .join(force_shuffle_join(owners), ["vin", "dt"], "left")
        .join(force_shuffle_join(sim_cards), ["vin", "dt"], "left")
        .select(
            "vin",
            "plate_no",
            "production_date",
            "sales_date",
            "color",
            "model_name",
            "series_name",
            "battery_type",
            "nedc_range",
            "owner_id",
            "iccid",
            "sim_operator",
            *alias_columns(
                region_name="region_code",
                vehicle_type=lit(VEHICLE_TYPE),
                power_type="motor_type",
                is_valid_owner=fill_null("is_valid_owner", 0),
                start_date="dt",
                snapshot_date="dt",
            ),
        )
    )


def build_vehicle_history(raw: RawInputs) -> DataFrame:
    """Build the SCD Type 2 vehicle history from scratch using all snapshots in ``raw``."""
    snapshot_date = col("start_date")
    effective_date = when(
        snapshot_date == first_snapshot_day(raw.master("vehicle")), lit(HISTORY_START)
    ).otherwise(snapshot_date)
    return _with_surrogate_key(
        build_history(
            build_vehicle_snapshots(raw).withColumn("start_date", effective_date),
            "vin",
            _get_tracked_columns(),
        )
    )


def merge_vehicles(history: DataFrame, raw: RawInputs, since: date) -> DataFrame:
    """Merge snapshots into the existing history. ``raw`` must contain every snapshot from ``since`` onward."""
    return _with_surrogate_key(
        extend_history(
            history.drop("vehicle_sk"),
            build_vehicle_snapshots(raw),
            "vin",
            _get_tracked_columns(),
            since,
        )
    )


def with_vehicle(
    df: DataFrame, vehicles: DataFrame, date_column: str, salting: Salting = UNSALTED
) -> DataFrame:
    """Join vehicle attributes as of ``date_column``. Unmatched rows get surrogate key -1 and null attributes."""
    attributes = vehicles.select(
        "vin",
        "start_date",
        "end_date",
        "vehicle_sk",
        "model_name",
        "battery_type",
        "owner_id",
        *alias_columns(
            province_code=province_code("region_name"),
            city_code=city_code("region_name"),
        ),
    )
    return join_version(df, attributes, "vin", date_column, salting).fillna(
        {"vehicle_sk": UNKNOWN_KEY}
    )


def drop_vehicle_columns(df: DataFrame) -> DataFrame:
    """Drop the columns added by ``with_vehicle``."""
    return df.drop(
        "vehicle_sk",
        "model_name",
        "battery_type",
        "owner_id",
        "province_code",
        "city_code",
    )
