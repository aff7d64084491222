"""Entry points that each fit a model on a raw input directory and return its results."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from voltwarden.days import DayRange
from voltwarden.learning import battery_fade, driving_styles, thermal_warning, topics
from voltwarden.plans.views import Views
from voltwarden.sources.inputs import RawInputs


def soh_fade_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each battery's predicted state of health on its last observed date and 90 days later."""
    return battery_fade.forecast_soh_fade(RawInputs(spark, data_dir)["telemetry"])


def thermal_risk_early_warning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vehicle's predicted thermal risk as of two weeks before the last arrival, with the actual outcome."""
    raw_inputs = RawInputs(spark, data_dir)
    last_arrival = DayRange.of(raw_inputs.arrival_range("telemetry")).last
    return thermal_warning.predict_thermal_risk(
        raw_inputs["telemetry"],
        last_arrival - timedelta(days=thermal_warning.HORIZON_DAYS),
    )


def driver_style_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster drivers into four driving styles based on the distribution of their risk events."""
    return driving_styles.cluster_driving_styles(
        driving_styles.event_mix(Views(RawInputs(spark, data_dir)).behavior)
    )


def feedback_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all app feedback and complaints with their assigned topics."""
    raw_inputs = RawInputs(spark, data_dir)
    return topics.fit_and_assign_topics(
        topics.user_texts(raw_inputs["log_lines"], raw_inputs["change_log"])
    )


def feedback_topic_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekly volume and share of each topic, to help identify emerging issues."""
    return topics.compute_weekly_trends(feedback_topics(spark, data_dir))
