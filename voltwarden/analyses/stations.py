"""Charging station usage analyses."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count

from voltwarden.functions.aggregates import percent
from voltwarden.functions.columns import UNKNOWN, alias_columns, all_not_null
from voltwarden.functions.times import MINUTE, seconds_between
from voltwarden.functions.units import kilowatt_hours
from voltwarden.operators.history import join_daily_snapshot
from voltwarden.operators.intervals import compute_occupancy
from voltwarden.operators.statistics import trimmed_mean
from voltwarden.session import materialize


def find_peak_occupancy(sessions: DataFrame) -> DataFrame:
    """Find every continuous interval during which a station had its peak number of vehicles plugged in."""
    intervals = materialize(
        compute_occupancy(sessions, "station_id", "plug_in_time", "pull_out_time")
    )
    peaks = intervals.groupBy("station_id").agg(F.max("level").alias("level"))
    return intervals.join(peaks, ["station_id", "level"], "left_semi").select(
        "station_id",
        *alias_columns(peak_start="since", peak_end="until", peak_cnt="level"),
        (seconds_between("since", "until") / MINUTE).alias("duration_min"),
    )


def compute_trimmed_mean_energy(sessions: DataFrame) -> DataFrame:
    """Compute each station's mean energy per session, excluding one minimum and one maximum value."""
    return (
        sessions.filter(all_not_null("station_id", "charged_energy"))
        .groupBy("station_id")
        .agg(
            *alias_columns(
                session_cnt=count("*"),
                min_energy=F.min("charged_energy"),
                max_energy=F.max("charged_energy"),
                trimmed_mean=kilowatt_hours(
                    trimmed_mean(kilowatt_hours.encode("charged_energy"))
                ),
            )
        )
        .filter(all_not_null("trimmed_mean"))
    )


def aggregate_stop_reasons(sessions: DataFrame, piles: DataFrame) -> DataFrame:
    """Aggregate finished sessions by operator, pile type and stop reason, with mean duration and final SOC."""
    pile_columns = ["operator_name", "pile_type"]
    finished_sessions = sessions.filter(col("session_status") != "CHARGING")
    reason_stats = (
        join_daily_snapshot(
            finished_sessions, piles.select("pile_id", "dt", *pile_columns), "pile_id"
        )
        .fillna(UNKNOWN, [*pile_columns, "stop_reason"])
        .groupBy(*pile_columns, "stop_reason")
        .agg(
            *alias_columns(
                session_cnt=count("*"),
                abnormal_cnt=F.sum("is_abnormal_stop"),
                avg_charge_duration_min=avg("charge_duration_min"),
                avg_end_soc=avg("end_soc"),
            )
        )
    )
    group_total = F.sum("session_cnt").over(Window.partitionBy(*pile_columns))
    return reason_stats.withColumn("session_share", percent("session_cnt", group_total))
