"""Entry points that each build one summary from a raw input directory. Daily tables are written and read back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from voltwarden.plans import refreshes
from voltwarden.plans.views import SharedViews, Views
from voltwarden.sources.inputs import RawInputs
from voltwarden.sources.warehouse import round_trip_table
from voltwarden.summaries.charging import with_session_metrics


def _build_summary(
    spark: SparkSession,
    data_dir: str,
    spec: refreshes.SummarySpec,
    shared_columns: tuple[str, ...] = (),
) -> DataFrame:
    raw_inputs = RawInputs(spark, data_dir)
    return round_trip_table(
        spec.table,
        spec.rows(
            SharedViews(raw_inputs, shared_columns)
            if shared_columns
            else Views(raw_inputs)
        ),
    )


def vehicle_running_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mileage, duration, trips, speed, energy, temperatures and data quality per vehicle and day."""
    return _build_summary(spark, data_dir, refreshes.VEHICLE_RUNNING)


def vehicle_behavior_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return risk event counts and the driving score per vehicle and day."""
    return _build_summary(spark, data_dir, refreshes.VEHICLE_BEHAVIOR)


def vehicle_running_30d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trailing-month mileage, energy, driving score and battery health per vehicle and ingestion date."""
    return _build_summary(
        spark,
        data_dir,
        refreshes.VEHICLE_TRAILING,
        refreshes.TRAILING_TELEMETRY_COLUMNS,
    )


def region_running_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return driving, risk event and accident metrics per city of registration and day."""
    return _build_summary(spark, data_dir, refreshes.REGION_RUNNING)


def battery_health_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cell consistency, temperature, SOC, SOH and risk flags per battery and day."""
    return _build_summary(spark, data_dir, refreshes.BATTERY_HEALTH)


def battery_abnormal_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return abnormal sample counts, durations and peak values per battery, for days with abnormal samples."""
    return _build_summary(spark, data_dir, refreshes.BATTERY_ABNORMAL)


def vehicle_charging_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return charging outcomes, energy, power, fast-charge ratio and over-temperature counts per vehicle and day."""
    return _build_summary(spark, data_dir, refreshes.VEHICLE_CHARGING)


def charge_session_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return peak power, peak temperature and threshold violation counts from each charging session's samples."""
    views = Views(RawInputs(spark, data_dir))
    sessions = views.sessions.select(
        "session_id", "vin", "station_id", "plug_in_time", "session_status", "avg_power"
    )
    return with_session_metrics(sessions, views.monitor)


def station_operation_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return session counts, energy, revenue, utilisation and faulty pile counts per charging station and day."""
    return _build_summary(spark, data_dir, refreshes.STATION_OPERATION)


def vehicle_alarm_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alarm counts by level and category, and the number of work orders created, per vehicle and day."""
    return _build_summary(spark, data_dir, refreshes.VEHICLE_ALARMS)


def alarm_response_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily work order volume, backlog, SLA compliance, outcomes and satisfaction."""
    return _build_summary(spark, data_dir, refreshes.ALARM_RESPONSE)


def complaint_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily complaint volume, backlog, counts by type, SLA compliance, satisfaction and compensation."""
    return _build_summary(spark, data_dir, refreshes.COMPLAINT_HANDLING)


def vehicle_safety_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return driving, battery, alarm and accident metrics in one row per vehicle and day."""
    return _build_summary(
        spark, data_dir, refreshes.VEHICLE_SAFETY, refreshes.SAFETY_TELEMETRY_COLUMNS
    )
