"""Entry points that each run one analysis directly on a directory of raw inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from voltwarden.analyses import (
    batteries,
    faults,
    motors,
    people,
    piles,
    places,
    spikes,
    stations,
    terminals,
    trips,
)
from voltwarden.dimensions.equipment import build_charging_pile_dim
from voltwarden.facts.cases import get_current_repairs
from voltwarden.plans.views import Views
from voltwarden.sources import conversion, logs
from voltwarden.sources.inputs import RawInputs
from voltwarden.summaries.driving import aggregate_accidents_daily


def segment_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vehicle's trips in order, with distance, top speed and energy."""
    return trips.sessionize_trips(Views(RawInputs(spark, data_dir)).running)


def detect_risk_events(
    spark: SparkSession,
    data_dir: str,
    thresholds: trips.RiskThresholds = trips.RiskThresholds(),
) -> DataFrame:
    """Detect hard braking, hard acceleration and sustained speeding from telemetry rather than reported events."""
    return trips.detect_risky_manoeuvres(
        RawInputs(spark, data_dir)["telemetry"], thresholds
    )


def trajectory_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a vehicle's samples from five minutes before each of its accidents to two minutes after, in order."""
    raw = RawInputs(spark, data_dir)
    return trips.extract_accident_trajectories(raw["telemetry"], Views(raw).accidents)


def motor_load_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each drive motor's daily speed, torque and temperature with the vehicle's other motors."""
    return motors.compute_daily_motor_stats(Views(RawInputs(spark, data_dir)).running)


def weak_cell_screening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cells whose voltage is low relative to the rest of their pack."""
    return batteries.find_weak_cells(RawInputs(spark, data_dir)["telemetry"])


def voltage_spread_longest_rise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each vehicle's longest streak of days with an increasing end-of-day cell voltage spread."""
    return batteries.find_longest_spread_increase(
        RawInputs(spark, data_dir)["telemetry"]
    )


def battery_alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize repeated battery alarms into episodes, with their duration and worst readings."""
    return batteries.sessionize_alarms(Views(RawInputs(spark, data_dir)).alarms)


def soh_period_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the month-on-month and year-on-year change in each battery's mean state of health."""
    return batteries.compute_monthly_soh(Views(RawInputs(spark, data_dir)).cells)


def battery_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the state-of-health distribution and the share of over-temperature samples by battery type."""
    views = Views(RawInputs(spark, data_dir))
    return batteries.compute_soh_distribution(views.cells, views.vehicles)


def approx_battery_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily fleet percentiles of cell voltage spread and peak battery temperature."""
    return batteries.compute_daily_percentiles(RawInputs(spark, data_dir)["telemetry"])


def station_peak_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each station's peak number of plugged-in vehicles, and every interval at that peak."""
    return stations.find_peak_occupancy(Views(RawInputs(spark, data_dir)).sessions)


def trimmed_mean_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's mean energy per session, excluding its smallest and largest session."""
    return stations.compute_trimmed_mean_energy(
        Views(RawInputs(spark, data_dir)).sessions
    )


def charging_stop_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate stop reasons by operator and pile type to identify equipment that interrupts charging sessions."""
    raw = RawInputs(spark, data_dir)
    return stations.aggregate_stop_reasons(
        Views(raw).sessions,
        build_charging_pile_dim(raw.master("pile"), raw.master("station")),
    )


def pile_incidents_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count overheating, over-current, contact and abnormal-stop events per pile and month, relative to usage."""
    raw = RawInputs(spark, data_dir)
    return piles.aggregate_monthly_incidents(
        raw["charge_events"],
        build_charging_pile_dim(raw.master("pile"), raw.master("station")),
    )


def connector_temperature_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare charging connector and battery temperatures per vehicle, pile and day, with threshold violations."""
    raw = RawInputs(spark, data_dir)
    readings = piles.extract_connector_readings(raw["log_lines"])
    return piles.compute_daily_connector_stats(
        conversion.with_charger(readings, raw["charge_events"])
    )


def accidents_by_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly accidents, severity and casualties by the district, city and province where they happened."""
    raw = RawInputs(spark, data_dir)
    return places.aggregate_accidents_by_region(
        Views(raw).accidents, raw["admin_regions"]
    )


def alarm_region_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the district, city and province of each sample that has a fault code."""
    raw = RawInputs(spark, data_dir)
    return places.reverse_geocode_alarms(raw["telemetry"], raw["admin_regions"])


def event_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count risk events, alarms and accidents on a 0.01-degree grid."""
    views = Views(RawInputs(spark, data_dir))
    return places.build_heatmap(
        RISK=views.behavior, ALARM=views.bare_alarms, ACCIDENT=views.accidents
    )


def risk_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster adjacent grid cells with many risk events into hotspots of arbitrary shape."""
    return places.find_hotspots(Views(RawInputs(spark, data_dir)).behavior)


def apply_alarm_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all violations of the threshold rules that were enabled when each sample arrived."""
    raw = RawInputs(spark, data_dir)
    return faults.find_rule_violations(raw["telemetry"], raw.master("rule"))


def component_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fault rates by model, battery supplier, production batch and motor supplier."""
    raw = RawInputs(spark, data_dir)
    return faults.compute_component_fault_rates(
        Views(raw).alarms, raw["vehicle_master"], raw["vehicle_links"]
    )


def repair_cost_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate repair orders, cost and workshop time by vehicle model and spare part."""
    raw = RawInputs(spark, data_dir)
    return faults.aggregate_repair_costs(
        get_current_repairs(raw["change_log"]), Views(raw).vehicles
    )


def alarm_workorder_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count alarms that led to a work order, and false alarms, per fault code."""
    views = Views(RawInputs(spark, data_dir))
    return faults.compute_workorder_coverage(views.bare_alarms, views.workorders)


def metric_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's daily accident, alarm and risk event rates, and flag spikes above the rolling baseline."""
    views = Views(RawInputs(spark, data_dir))
    return spikes.detect_model_spikes(
        views.running_days,
        views.behavior_days,
        views.alarm_days,
        aggregate_accidents_daily(views.accidents),
        views.vehicles,
    )


def terminal_online_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each terminal's daily uptime and its login, logout and error counts."""
    return terminals.compute_daily_uptime(
        logs.parse_system_events(RawInputs(spark, data_dir)["log_lines"])
    )


def firmware_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate terminal errors and connection duration by the firmware version running at the time."""
    return terminals.compute_firmware_stability(
        logs.parse_system_events(RawInputs(spark, data_dir)["log_lines"])
    )


def login_longest_streak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each terminal's longest streak of login days, allowing one-day gaps."""
    return terminals.find_longest_login_streaks(
        logs.parse_system_events(RawInputs(spark, data_dir)["log_lines"])
    )


def approx_active_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct active vehicles over trailing 1-, 7- and 30-day windows, and to date."""
    return terminals.estimate_active_vehicles(RawInputs(spark, data_dir)["telemetry"])


def telemetry_quality_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each arrival day's telemetry for duplicates, late rows, unknown vehicles and invalid keys or readings."""
    raw = RawInputs(spark, data_dir)
    return terminals.audit_telemetry_quality(raw["telemetry"], raw["vehicle_master"])


def driver_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare risk events and accidents across age groups and licence classes."""
    views = Views(RawInputs(spark, data_dir))
    return people.aggregate_risk_by_profile(
        views.behavior, views.accidents, views.vehicles, views.users
    )


def feedback_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count app feedback by day, type and city, after deduplicating redelivered log lines."""
    return people.aggregate_daily_feedback(
        logs.app_feedback(
            logs.deduplicate_lines(RawInputs(spark, data_dir)["log_lines"])
        )
    )
