"""Driving analyses: trip sessionization, risky manoeuvre detection and accident trajectories."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, row_number, when

from voltwarden.facts.driving import STATUS_POWERED_ON, running_samples
from voltwarden.facts.samples import SAMPLE_KEY, build_samples
from voltwarden.functions.aggregates import TwoPhaseAggregates
from voltwarden.functions.columns import alias_columns, fill_null, all_not_null
from voltwarden.functions.times import MICROS, micros_between, seconds_between
from voltwarden.functions.units import power_centiwatts, centiwatts_to_kwh, tenths
from voltwarden.operators.intervals import join_within_time_window
from voltwarden.operators.sequences import (
    Fields,
    sessionize,
    find_consecutive_pairs,
    running_total,
    within_seconds,
)
from voltwarden.session import materialize
from voltwarden.summaries.driving import driven_tenths, is_same_trip


@dataclass(frozen=True)
class RiskThresholds:
    """Risk detection thresholds. Speeds are in km/h; samples more than ``max_gap_seconds`` apart are not compared."""

    harsh_change_per_second: float = 2
    speed_limit: float = 120
    speeding_seconds: int = 60
    max_gap_seconds: int = 30


def sessionize_trips(samples: DataFrame) -> DataFrame:
    """Group each vehicle's samples into numbered trips with distance, top speed and energy. Trips can span midnight."""

    def is_idle(sample: Fields) -> Column:
        return fill_null(sample["vehicle_status"] != STATUS_POWERED_ON, True)

    sessions = sessionize(
        samples,
        ["vin"],
        "collect_time",
        state=["vehicle_status", "speed", "odometer"],
        continues=lambda prev, curr: is_same_trip(prev, curr)
        | (is_idle(prev) & is_idle(curr)),
        totals=TwoPhaseAggregates(
            sums={"power": power_centiwatts("total_voltage", "total_current")},
            maxes={"max_speed": "speed"},
        ),
        steps={"tenths": driven_tenths},
    )
    trip_columns = dict(
        start_time="first.collect_time",
        end_time="last.collect_time",
        sample_cnt="row_cnt",
        distance_km=col("tenths") / 10,
        max_speed="max_speed",
        energy_kwh=centiwatts_to_kwh("power"),
    )
    trips = materialize(
        sessions.filter(~is_idle(col("first"))).select(
            "vin", *alias_columns(**trip_columns)
        )
    )
    numbered_trips = running_total(trips, ["vin"], "start_time", lit(1))
    return numbered_trips.select(
        "vin", col("running_total").alias("trip_no"), *trip_columns
    )


def detect_risky_manoeuvres(
    telemetry: DataFrame, thresholds: RiskThresholds = RiskThresholds()
) -> DataFrame:
    """Detect hard braking, hard acceleration and sustained speeding using only speed, rounded to 0.1 km/h."""
    speeds = (
        build_samples(telemetry, speed=F.round("speed", 1))
        .filter(all_not_null("speed"))
        .select(*SAMPLE_KEY, "speed")
    )
    is_within_gap = within_seconds("collect_time", thresholds.max_gap_seconds)

    def is_harsh(prev: Fields, curr: Fields) -> Column:
        # Use integer tenths of km/h and microseconds so rounding never drops a change exactly at the threshold.
        scaled_change = F.abs(tenths(curr["speed"]) - tenths(prev["speed"])) * MICROS
        elapsed_micros = micros_between(prev["collect_time"], curr["collect_time"])
        return is_within_gap(prev, curr) & (
            scaled_change
            >= elapsed_micros * float(thresholds.harsh_change_per_second * 10)
        )

    def is_speeding(sample: Fields) -> Column:
        return sample["speed"] > thresholds.speed_limit

    def build_event_columns(
        event_type: Column,
        first: Column,
        last: Column,
        max_speed: Column,
        sample_cnt: Column,
    ) -> list[Column]:
        return alias_columns(
            vin="vin",
            event_type=event_type,
            start_time=first["collect_time"],
            end_time=last["collect_time"],
            start_speed=first["speed"],
            end_speed=last["speed"],
            max_speed=max_speed,
            sample_cnt=sample_cnt.cast("bigint"),
        )

    prev_sample = col("before")
    curr_sample = col("row")
    harsh_type = when(
        curr_sample["speed"] < prev_sample["speed"], "HARD_BRAKE"
    ).otherwise("HARD_ACCEL")
    harsh_events = find_consecutive_pairs(
        speeds, ["vin"], ["collect_time"], is_harsh
    ).select(
        *build_event_columns(
            harsh_type,
            prev_sample,
            curr_sample,
            greatest(prev_sample["speed"], curr_sample["speed"]),
            lit(2),
        )
    )

    first, last = col("first"), col("last")
    sessions = sessionize(
        speeds,
        ["vin"],
        "collect_time",
        state=["speed"],
        continues=lambda prev, curr: is_within_gap(prev, curr)
        & (is_speeding(prev) == is_speeding(curr)),
        totals=TwoPhaseAggregates(maxes={"max_speed": "speed"}),
    )
    is_sustained = (
        seconds_between(first["collect_time"], last["collect_time"])
        >= thresholds.speeding_seconds
    )
    speeding_events = sessions.filter(is_speeding(first) & is_sustained).select(
        *build_event_columns(
            lit("SPEEDING"), first, last, col("max_speed"), col("row_cnt")
        )
    )
    return harsh_events.unionByName(speeding_events)


def extract_accident_trajectories(
    telemetry: DataFrame,
    accidents: DataFrame,
    seconds_before: int = 300,
    seconds_after: int = 120,
) -> DataFrame:
    """Return numbered samples in the window from ``seconds_before`` to ``seconds_after`` around each accident."""
    valid_accidents = accidents.filter(all_not_null("vin", "accident_time")).select(
        "report_id", "vin", "accident_time"
    )

    def join_accidents(samples: DataFrame, how: str) -> DataFrame:
        return join_within_time_window(
            samples,
            "collect_time",
            valid_accidents,
            "accident_time",
            "vin",
            seconds_before,
            seconds_after,
            how,
        )

    # Filter first to avoid deduplicating all telemetry. This is safe because duplicates share a VIN and timestamp.
    window_samples = running_samples(join_accidents(telemetry, "left_semi"))
    return join_accidents(window_samples, "inner").select(
        "report_id",
        "vin",
        "collect_time",
        row_number()
        .over(Window.partitionBy("report_id").orderBy("collect_time"))
        .cast("bigint")
        .alias("seq"),
        seconds_between("accident_time", "collect_time").alias("offset_sec"),
        "speed",
        "brake_pedal_status",
        "accelerator_pedal",
        "soc",
        "lat",
        "lon",
        "is_valid_gps",
    )
