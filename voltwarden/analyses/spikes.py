"""Detect spikes in each vehicle model's accident, alarm and risk event rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, stddev_samp, unix_date, when

from voltwarden.dimensions.vehicles import with_vehicle
from voltwarden.functions.aggregates import ratio, total
from voltwarden.functions.columns import (
    unpivot_columns,
    to_flag,
    alias_columns,
    fill_unknown,
)
from voltwarden.operators.combine import union_by_name
from voltwarden.summaries.driving import VEHICLE_DAY_KEYS

# Maps each metric name to its daily count column.
METRICS = {
    "ACCIDENT": "accident_cnt",
    "ALARM": "total_alarm_cnt",
    "RISK_EVENT": "total_risk_event_cnt",
}

BASELINE_DAYS = 14
MIN_BASELINE_DAYS = 5
Z_SCORE_THRESHOLD = 3

# Prevents floating-point error from flagging spikes in a constant series.
TOLERANCE = 1e-9


def detect_model_spikes(
    daily_running: DataFrame,
    daily_behavior: DataFrame,
    daily_alarms: DataFrame,
    daily_accidents: DataFrame,
    vehicles: DataFrame,
) -> DataFrame:
    """Compare each model's daily accidents, alarms and risk events per running vehicle with a rolling baseline."""
    daily_counts = union_by_name(
        daily_running.select(*VEHICLE_DAY_KEYS, lit(1).alias("running")),
        daily_behavior.select(*VEHICLE_DAY_KEYS, "total_risk_event_cnt"),
        daily_alarms.select(*VEHICLE_DAY_KEYS, "total_alarm_cnt"),
        daily_accidents.select(*VEHICLE_DAY_KEYS, "accident_cnt"),
    )
    rates = (
        with_vehicle(daily_counts, vehicles, "stat_date")
        .groupBy(fill_unknown("model_name").alias("model_name"), "stat_date")
        .agg(
            *(
                ratio(total(count_col), F.sum("running")).alias(count_col)
                for count_col in METRICS.values()
            )
        )
        .dropna()
        .select(
            "model_name",
            "stat_date",
            unpivot_columns("metric", "metric_value", **METRICS),
        )
    )
    metric_window = Window.partitionBy("model_name", "metric").orderBy(
        unix_date("stat_date")
    )
    baseline_window = metric_window.rangeBetween(-BASELINE_DAYS, -1)
    day_count = count("*").over(baseline_window)
    mean = when(
        day_count >= MIN_BASELINE_DAYS, avg("metric_value").over(baseline_window)
    )
    upper_limit = mean + Z_SCORE_THRESHOLD * stddev_samp("metric_value").over(
        baseline_window
    )
    return rates.select(
        "*",
        *alias_columns(
            baseline_days=day_count, baseline_mean=mean, upper_limit=upper_limit
        ),
    ).withColumn(
        "is_spike", to_flag(col("metric_value") - col("upper_limit") > TOLERANCE)
    )
