"""Update each dimension table from the snapshots in a load."""

from __future__ import annotations

from pyspark.sql.functions import col

from voltwarden.dimensions import equipment, regions, users, vehicles
from voltwarden.plans.load import Load


def load_vehicles(load: Load) -> None:
    """Merge the snapshots into the vehicle history. The initial snapshot is backdated, so it also affects older facts."""
    table = load.warehouse[vehicles.VEHICLES]
    if table.read().filter(col("snapshot_date") < load.days.first).isEmpty():
        load.journal.note(table.spec.name, [vehicles.HISTORY_START])
        table.replace(vehicles.build_vehicle_history(load.arrivals))
    else:
        table.replace(
            vehicles.merge_vehicles(table.read(), load.arrivals, since=load.days.first)
        )


def load_users(load: Load) -> None:
    """Merge the snapshots into the user history."""
    table = load.warehouse[users.USERS]
    table.replace(
        users.merge_users(
            table.read(), load.arrivals.master("user"), since=load.days.first
        )
    )


def load_battery_packs(load: Load) -> None:
    """Overwrite the battery pack dimension for the load's date range."""
    packs = equipment.build_battery_pack_dim(
        load.arrivals.master("pack"), load.arrivals.master("supplier")
    )
    load.warehouse[equipment.BATTERY_PACKS].replace_days(packs, load.days)


def load_charging_piles(load: Load) -> None:
    """Overwrite the charging pile dimension for the load's date range."""
    piles = equipment.build_charging_pile_dim(
        load.arrivals.master("pile"), load.arrivals.master("station")
    )
    load.warehouse[equipment.CHARGING_PILES].replace_days(piles, load.days)


def load_fault_codes(load: Load) -> None:
    """Overwrite the fault codes with the latest available snapshot, which is an older one if the nightly extract failed."""
    load.warehouse[equipment.FAULT_CODES].replace(
        equipment.fault_codes(load.known.master("fault"))
    )


def load_regions(load: Load) -> None:
    """Overwrite the region hierarchy."""
    load.warehouse[regions.REGIONS].replace(
        regions.flatten_regions(load.raw["admin_regions"])
    )


DIMENSION_LOADS = {
    vehicles.VEHICLES: load_vehicles,
    users.USERS: load_users,
    equipment.BATTERY_PACKS: load_battery_packs,
    equipment.CHARGING_PILES: load_charging_piles,
    equipment.FAULT_CODES: load_fault_codes,
    regions.REGIONS: load_regions,
}
