"""Entry points that compute fleet metrics and reports directly from a directory of raw inputs."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltwarden.facts.charging import with_station
from voltwarden.functions.columns import UNKNOWN
from voltwarden.plans.refreshes import (
    REPORT_TELEMETRY_COLUMNS,
    build_daily_safety_report,
)
from voltwarden.plans.views import SharedViews, Views
from voltwarden.reports import periods
from voltwarden.sources.inputs import RawInputs
from voltwarden.sources.warehouse import round_trip_table


def accident_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly accidents per model: by severity, per ten thousand vehicles and per million kilometres."""
    views = Views(RawInputs(spark, data_dir))
    return periods.aggregate_accidents_by_month(
        views.accidents, views.running_days, views.vehicles
    )


def charging_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly abnormal-stop and success rates, charge duration and peak temperature per vehicle and per station."""
    views = Views(RawInputs(spark, data_dir))
    return periods.aggregate_charging_by_month(
        views.sessions, views.monitor, VEHICLE="vin", STATION="station_id"
    )


def charging_network_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly charging metrics per station operator, province and city, for comparing networks.

    Sessions whose station is unmatched or has no region are grouped under Unknown, so every grain covers all sessions.
    """
    views = Views(RawInputs(spark, data_dir))
    network_columns = ["operator_name", "province", "city"]
    sessions = with_station(
        views.sessions, views.raw.master("station"), *network_columns
    ).fillna(UNKNOWN, network_columns)
    return periods.aggregate_charging_by_month(
        sessions,
        views.monitor,
        OPERATOR="operator_name",
        PROVINCE="province",
        CITY="city",
    )


def complaint_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly complaints overall and by model, province and type, with open counts and on-time closures."""
    views = Views(RawInputs(spark, data_dir))
    return periods.aggregate_complaints_by_month(views.complaints, views.vehicles)


def team_response_quarterly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quarterly metrics per rescue team: work order volume, response time, SLA breaches and arrival time."""
    return periods.aggregate_teams_by_quarter(
        Views(RawInputs(spark, data_dir)).workorders
    )


def running_multi_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly, monthly and quarterly running metrics by vehicle, model, city, province and fleet."""
    views = Views(RawInputs(spark, data_dir))
    return periods.aggregate_running_by_period(views.running_days, views.vehicles)


def vehicle_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cumulative mileage, driving time, energy and risk events per vehicle and day."""
    views = Views(RawInputs(spark, data_dir))
    return periods.compute_cumulative_totals(views.running_days, views.behavior_days)


def top_risk_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten vehicles by driving penalty points for each month and model, including ties."""
    views = Views(RawInputs(spark, data_dir))
    return periods.rank_risk_vehicles_by_month(views.behavior, views.vehicles)
