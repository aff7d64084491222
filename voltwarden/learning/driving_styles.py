"""Cluster drivers into driving styles based on the distribution of their risk events."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    avg,
    col,
    count,
    count_if,
    expr,
    lit,
    struct,
)

from voltwarden.functions.columns import all_not_null
from voltwarden.functions.risk_types import is_risk_type
from voltwarden.session import materialize

# Clustering features and the risk types that each one counts.
EVENT_TYPES_BY_FEATURE = {
    "harsh_share": ("HARD_BRAKE", "HARD_ACCEL", "SHARP_TURN"),
    "speeding_share": ("SPEEDING",),
    "fatigue_share": ("FATIGUE",),
    "unbuckled_share": ("UNBUCKLED",),
}

MIN_EVENTS = 10

Centroid = Sequence[float]


def event_mix(behavior: DataFrame) -> DataFrame:
    """Compute the share of events in each risk category for drivers with at least ``MIN_EVENTS`` events."""
    shares = [
        (count_if(is_risk_type("risk_type", *types)) / count("*")).alias(name)
        for name, types in EVENT_TYPES_BY_FEATURE.items()
    ]
    drivers_df = (
        behavior.filter(all_not_null("user_id"))
        .groupBy("user_id")
        .agg(count("*").alias("event_cnt"), *shares)
    )
    return drivers_df.filter(col("event_cnt") >= MIN_EVENTS)


def cluster_driving_styles(features: DataFrame) -> DataFrame:
    """Assign each driver a ``segment`` using k-means, with one cluster per feature.

    Clusters are initialized by each driver's largest share, and iterating never increases the cost. This needs no
    random seed and keeps the meaning of each segment stable across runs.
    """
    features = materialize(features)
    shares = array(*EVENT_TYPES_BY_FEATURE)
    centroids = _compute_centroids(
        features, array_position(shares, array_max(shares)) - 1
    )
    if not centroids:
        return features.withColumn("segment", lit(0))
    for empty_segment_id in sorted(
        set(range(len(EVENT_TYPES_BY_FEATURE))) - centroids.keys()
    ):
        centroids[empty_segment_id] = features.agg(
            F.max(struct(_nearest_centroid(centroids)["distance"], shares))
        ).first()[0][1]
    # Each iteration lowers the cost until convergence. Stopping on any repeated state also handles rounding oscillation.
    centroid_history = []
    while centroids not in centroid_history:
        centroid_history.append(centroids)
        centroids = _compute_centroids(
            features, _nearest_centroid(centroids)["segment"]
        )
    return features.withColumn("segment", _nearest_centroid(centroids)["segment"])


def _compute_centroids(features: DataFrame, segment: Column) -> dict[int, Centroid]:
    """Compute each segment's centroid. Decimal sums are exact, so the result is independent of partitioning."""
    means_df = features.groupBy(segment).agg(
        *(avg(col(name).cast("decimal(13, 12)")) for name in EVENT_TYPES_BY_FEATURE)
    )
    return {
        segment_id: [float(value) for value in centroid]
        for segment_id, *centroid in means_df.collect()
    }


def _nearest_centroid(centroids: dict[int, Centroid]) -> Column:
    """Return a struct with the squared ``distance`` to the nearest centroid and its ``segment``."""

    def build_candidate_sql(segment_id: int, centroid: Centroid) -> str:
        distance_sql = " + ".join(
            f"pow({name} - {value!r}D, 2)"
            for name, value in zip(EVENT_TYPES_BY_FEATURE, centroid)
        )
        return f"named_struct('distance', {distance_sql}, 'segment', {segment_id})"

    return expr(
        f"array_min(array({', '.join(build_candidate_sql(*entry) for entry in centroids.items())}))"
    )
