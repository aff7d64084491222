"""Raw input tables for the warehouse and their declared schemas."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import date
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from voltwarden.days import DayRange, get_day_range
from voltwarden.operators.combine import union_by_name
from voltwarden.sources.folders import Folder

# ``dt`` is the row's arrival date, or the snapshot date in snapshot tables.
SCHEMAS = {
    "telemetry": """
        msg_id string, vin string, collect_time timestamp, receive_time timestamp,
        vehicle_status int, charge_status int, run_mode int, dc_status int, gear_position int,
        accelerator_pedal int, brake_pedal_status int, speed double, odometer bigint,
        total_voltage int, total_current int, soc int, insulation_res int,
        motors array<struct<motor_seq: int, motor_status: tinyint, controller_temp: double, motor_speed: int,
            motor_torque: double, motor_temp: double, input_voltage: double, dc_bus_current: double>>,
        lat bigint, lon bigint, gps_status int, pack_voltage int, pack_current int, soh int,
        cell_volt_list array<int>, probe_temp_list array<int>,
        max_voltage_value int, max_voltage_system_no int, max_voltage_cell_no int,
        min_voltage_value int, min_voltage_system_no int, min_voltage_cell_no int,
        max_temp_value int, max_temp_system_no int, max_temp_probe_no int,
        min_temp_value int, min_temp_system_no int, min_temp_probe_no int,
        alarm_level int, fault_codes array<string>, bms_charge_status int, charger_id string, station_id string,
        hr string, dt date""",
    "risk_events": """
        log_id bigint, vin string, user_id string, event_time timestamp, risk_type string, g_value double,
        duration int, start_speed double, end_speed double, max_speed double, turn_angle double,
        lat bigint, lon bigint, province string, city string, weather string, road_type string, dt date""",
    "charge_sessions": """
        log_id bigint, session_id string, vin string, user_id string, pile_id string, station_id string,
        plug_in_time timestamp, start_charge_time timestamp, end_charge_time timestamp, pull_out_time timestamp,
        start_soc int, end_soc int, charged_energy bigint, charged_amount bigint, session_status int,
        stop_reason string, dt date""",
    "charge_events": """
        log_id bigint, vin string, pile_id string, station_id string, event_time timestamp, event_type string,
        dt date""",
    "change_log": """
        log_id bigint, source_db string, source_table string, change_type string, ts bigint,
        payload string, old_values string, dt date""",
    "log_lines": "log_id bigint, topic string, line string, arrival_time timestamp",
    "vehicle_master": """
        vin string, plate_no string, production_date string, sales_date string, color string,
        region_code string, model_id string, create_time string, update_time string, dt date""",
    "vehicle_links": """
        link_id string, kind string, vin string,
        owner_rel struct<user_id: string, relation_type: int, bind_time: string, unbind_time: string, is_valid: int>,
        sim_card struct<sim_operator: string, active_date: string, flow_limit: int, status: int>,
        battery_pack struct<supplier_id: string, cell_model: string, cell_count: int, group_count: int,
            production_batch: string, rated_voltage: double>,
        motor struct<supplier_id: string, mount_position: int, peak_power: double, max_torque: double>,
        dt date""",
    "user_master": """
        user_id string, user_name string, gender int, age int, register_city string, license_level string,
        register_time string, phone_no string, id_no string, dt date""",
    "charge_stations": """
        station_id string, station_name string, operator_id string, lat double, lon double, pile_count int,
        region_code string, open_time string, dt date""",
    "charge_piles": """
        pile_id string, station_id string, power_rating double, connector_type int, voltage_platform int,
        status int, dt date""",
    "code_books": """
        code string, kind string,
        vehicle_model struct<model_name: string, series_name: string, battery_type: string,
            battery_capacity: double, motor_type: string, nedc_range: int>,
        supplier_info struct<supplier_name: string, component_type: string, contact_info: string>,
        fault struct<description: string, solution_guide: string, system_module: string, risk_level: int,
            is_safety_related: int>,
        alarm_rule struct<rule_name: string, metric_name: string, threshold_value: double, severity_level: int,
            enable_status: int, rule_version: string>,
        dt date""",
    "admin_regions": """
        region_id string, region_name string, region_level int, parent_id string,
        min_lat double, max_lat double, min_lon double, max_lon double""",
}

SESSION_STATUSES = {1: "CHARGING", 2: "COMPLETED", 3: "ABNORMAL", 4: "PAID"}

# The two charging pile events that start and end a connection. All other event types are incidents.
PLUG_IN, PULL_OUT = "PLUG_IN", "PULL_OUT"

DATED_INPUTS = tuple(
    name for name in SCHEMAS if name not in ("log_lines", "admin_regions")
)


@dataclass(frozen=True)
class MasterSource:
    """Source of a master table: an entire input table, or the rows of one ``kind`` with their ``details`` struct."""

    source: str
    id_column: str
    kind: str | None = None
    details: str | None = None
    shared: tuple[str, ...] = ()


MASTERS = {
    "vehicle": MasterSource("vehicle_master", "vin"),
    "user": MasterSource("user_master", "user_id"),
    "station": MasterSource("charge_stations", "station_id"),
    "pile": MasterSource("charge_piles", "pile_id"),
    "owner": MasterSource(
        "vehicle_links", "link_id", "OWNER", "owner_rel", shared=("vin",)
    ),
    "sim": MasterSource("vehicle_links", "link_id", "SIM", "sim_card", shared=("vin",)),
    "pack": MasterSource(
        "vehicle_links", "link_id", "PACK", "battery_pack", shared=("vin",)
    ),
    "motor": MasterSource(
        "vehicle_links", "link_id", "MOTOR", "motor", shared=("vin",)
    ),
    "model": MasterSource("code_books", "code", "MODEL", "vehicle_model"),
    "supplier": MasterSource("code_books", "code", "SUPPLIER", "supplier_info"),
    "fault": MasterSource("code_books", "code", "FAULT", "fault"),
    "rule": MasterSource("code_books", "code", "RULE", "alarm_rule"),
}


@dataclass(frozen=True)
class RawInputs:
    """Reader for the raw tables in ``folder``. Each ``<name>.parquet`` is a file or a directory, optionally partitioned by dt."""

    spark: SparkSession
    folder: str
    days: DayRange | None = None

    telemetry_names_charger: ClassVar[bool] = True
    telemetry_is_columnar: ClassVar[bool] = True

    def __getitem__(self, name: str) -> DataFrame:
        root = f"{self.folder}/{name}.parquet"
        reader = self.spark.read.schema(SCHEMAS[name])
        if self.days is None or name not in DATED_INPUTS:
            return reader.parquet(root)
        paths = [root]
        # Pass explicit partition paths: given the root, Spark would list the files of every partition before pruning.
        if partitions := Folder(self.spark, root).matching("dt=*"):
            selected_partitions = [
                part
                for part in partitions
                if date.fromisoformat(part.removeprefix("dt=")) in self.days
            ]
            reader = reader.option("basePath", root)
            paths = [f"{root}/{part}" for part in selected_partitions]
        return reader.parquet(*paths).filter(
            f"dt BETWEEN DATE'{self.days.first}' AND DATE'{self.days.last}'"
        )

    def master(self, name: str) -> DataFrame:
        """Return the daily snapshots of one master table with flattened columns."""
        master = MASTERS[name]
        source_df = self[master.source]
        if master.kind is None:
            return source_df
        filtered_df = source_df.filter(col("kind") == master.kind)
        return filtered_df.select(
            master.id_column, *master.shared, f"{master.details}.*", "dt"
        )

    def telemetry_days(self) -> DataFrame:
        """Return the distinct telemetry arrival dates (``dt``)."""
        return self["telemetry"].select("dt").distinct()

    def arrived(self, days: DayRange) -> RawInputs:
        """Return a copy of these inputs filtered to the given arrival dates."""
        return replace(self, days=days)

    def through(self, day: date) -> RawInputs:
        """Return a copy of these inputs as of the end of ``day``."""
        return self.arrived(DayRange(date.min, day))

    def arrival_range(self, *names: str) -> DayRange | None:
        """Return the arrival date range across the named tables, or ``None`` if they are all empty."""
        return get_day_range(
            union_by_name(*(self[name].select("dt") for name in names)), "dt"
        )


def first_snapshot_day(snapshots: DataFrame) -> Column:
    """Return the earliest ``dt`` as a scalar subquery."""
    return snapshots.agg(F.min("dt")).scalar()


def last_snapshot_day(snapshots: DataFrame) -> Column:
    """Return the latest ``dt`` as a scalar subquery."""
    return snapshots.agg(F.max("dt")).scalar()
