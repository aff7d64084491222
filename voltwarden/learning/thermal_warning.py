"""Predict which batteries will show thermal risk within the next two weeks.

To prevent data leakage, the model uses no data after the prediction cutoff. Training features are computed as of an
earlier cutoff, and training labels come from the period between the two cutoffs.
"""

from __future__ import annotations

import logging
from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Matrices
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, exp, lit

from voltwarden.facts.battery import (
    reported_max_temp,
    reported_temp_spread,
    has_thermal_risk,
)
from voltwarden.functions.aggregates import build_partial_means, merge_partial_means
from voltwarden.functions.columns import to_flag, alias_columns, fill_null, all_not_null
from voltwarden.functions.times import utc_day
from voltwarden.session import materialize

log = logging.getLogger(__name__)

HORIZON_DAYS = 14

# Candidate training horizons. The longest one with examples of both classes is used.
TRAINING_HORIZONS = (HORIZON_DAYS, 7, 3, 1)

# Risk can only increase with these features, so their coefficients are constrained to be non-negative.
FEATURES = (
    "past_risk_share",
    "mean_temp",
    "mean_daily_peak",
    "mean_spread",
    "mean_daily_spread",
)
REGULARISATION = 0.1
MAX_ITERATIONS = 50

# Round weights to this many decimal places to remove floating-point noise from the partition summation order.
WEIGHT_DIGITS = 5


def aggregate_daily_thermal_stats(telemetry: DataFrame) -> DataFrame:
    """Aggregate telemetry by vehicle, collection date and arrival date, so any cutoff can be applied afterwards."""
    return (
        telemetry.filter(all_not_null("vin", "collect_time", "max_temp_value"))
        .groupBy("vin", utc_day("collect_time").alias("day"), "dt")
        .agg(
            *build_partial_means(
                temp=reported_max_temp(), spread=reported_temp_spread()
            ),
            *alias_columns(
                risky=F.max(to_flag(has_thermal_risk())),
                peak_temp=F.max(reported_max_temp()),
                peak_spread=F.max(reported_temp_spread()),
            ),
        )
    )


def _build_features(daily_stats: DataFrame, cutoff: date) -> DataFrame:
    """Build per-vehicle features from rows that arrived on or before ``cutoff``."""
    sums = [
        F.sum(f"{name}_{suffix}").alias(f"{name}_{suffix}")
        for name in ("temp", "spread")
        for suffix in ("sum", "cnt")
    ]
    history_df = (
        daily_stats.filter(col("dt") <= cutoff)
        .groupBy("vin", "day")
        .agg(
            *sums,
            *(
                F.max(name).alias(name)
                for name in ("risky", "peak_temp", "peak_spread")
            ),
        )
    )
    return history_df.groupBy("vin").agg(
        *alias_columns(
            past_risk_share=avg("risky"),
            mean_temp=merge_partial_means("temp"),
            mean_daily_peak=avg("peak_temp"),
            mean_spread=fill_null(merge_partial_means("spread"), 0.0),
            mean_daily_spread=fill_null(avg("peak_spread"), 0.0),
        )
    )


def _build_labels(daily_stats: DataFrame, cutoff: date) -> DataFrame:
    """Label each vehicle that reported after ``cutoff`` by whether it showed thermal risk in that period."""
    return (
        daily_stats.filter(col("day") > cutoff)
        .groupBy("vin")
        .agg(F.max("risky").alias("label"))
    )


def _fit_risk_model(history: DataFrame, cutoff: date) -> Column:
    """Fit a logistic regression and return the predicted probability as an expression over the feature columns."""
    for horizon in TRAINING_HORIZONS:
        training_cutoff = cutoff - timedelta(days=horizon)
        training_df = materialize(
            _build_features(history, training_cutoff).join(
                _build_labels(history, training_cutoff), "vin"
            )
        )
        if training_df.select("label").distinct().count() == 2:
            break
        log.warning(
            "The history lacks examples of both outcomes over %d days.", horizon
        )
    else:
        log.warning(
            "No model can be learned; each vehicle's own past rate stands in for its probability."
        )
        return col("past_risk_share")
    model = LogisticRegression(
        regParam=REGULARISATION,
        maxIter=MAX_ITERATIONS,
        lowerBoundsOnCoefficients=Matrices.dense(
            1, len(FEATURES), [0.0] * len(FEATURES)
        ),
    ).fit(training_df.withColumn("features", array_to_vector(array(*FEATURES))))
    terms = [
        col(name) * round(float(weight), WEIGHT_DIGITS)
        for name, weight in zip(FEATURES, model.coefficients)
    ]
    return 1 / (1 + exp(-sum(terms, lit(round(model.intercept, WEIGHT_DIGITS)))))


def predict_thermal_risk(telemetry: DataFrame, cutoff: date) -> DataFrame:
    """Score each vehicle using data that arrived by ``cutoff``. ``label`` holds the later outcome, if known."""
    daily_stats_df = materialize(aggregate_daily_thermal_stats(telemetry))
    probability = _fit_risk_model(daily_stats_df.filter(col("dt") <= cutoff), cutoff)
    return (
        _build_features(daily_stats_df, cutoff)
        .join(_build_labels(daily_stats_df, cutoff), "vin", "left")
        .select(
            "vin", "past_risk_share", "label", probability.alias("risk_probability")
        )
    )
