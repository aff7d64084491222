"""Charging summaries: daily metrics per vehicle and per station, grouped by plug-in date."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, count_if

from voltwarden.dimensions.equipment import enrich_stations
from voltwarden.functions.aggregates import (
    count_matching,
    finalize_mean,
    build_partial_means,
    percent,
    positive_or_null,
    ratio,
    total,
)
from voltwarden.functions.columns import alias_columns, fill_null, all_not_null
from voltwarden.functions.times import HOUR
from voltwarden.operators.intervals import compute_peak_hour_load
from voltwarden.operators.skew import force_shuffle_join
from voltwarden.sources.warehouse import TableSpec
from voltwarden.summaries.driving import VEHICLE_DAY_KEYS

CHARGING_DAILY = TableSpec(
    "vehicle_charging_daily",
    "Charging outcomes, energy, power, fast share and overheating per vehicle and day.",
    """vin string, vehicle_sk string, stat_date date, charge_session_cnt bigint, completed_session_cnt bigint,
    abnormal_session_cnt bigint, abnormal_rate double, total_charged_energy double, total_charge_duration_min bigint,
    avg_charged_energy double, avg_charge_duration_min bigint, avg_soc_gain double, avg_charging_power double,
    max_charging_power double, over_temp_cnt bigint, over_current_cnt bigint, max_temp_during_charge double,
    fast_charge_cnt bigint, slow_charge_cnt bigint, fast_charge_ratio double""",
    internal="power_sum double, power_cnt bigint, minutes_sum bigint, minutes_cnt bigint",
    day="stat_date",
)

STATION_DAILY = TableSpec(
    "station_operation_daily",
    "Sessions, energy, revenue, utilisation and faulty piles per charging station and day.",
    """station_id string, station_name string, province string, city string, stat_date date,
    service_vehicle_cnt bigint, total_session_cnt bigint, completed_session_cnt bigint, abnormal_session_cnt bigint,
    total_charged_energy double, total_revenue double, avg_revenue_per_session double, pile_count int,
    total_charge_duration_hour double, avg_pile_utilization double, peak_hour_utilization double,
    abnormal_rate double, fault_pile_cnt bigint, avg_charging_power double""",
    day="stat_date",
)

STATION_DAY_KEYS = ["stat_date", "station_id"]
FAST_CHARGE_KILOWATTS = 50
FAULTY_PILE_STATUS = 3


def with_session_metrics(sessions: DataFrame, monitor_samples: DataFrame) -> DataFrame:
    """Enrich each session with vehicle telemetry metrics that the charging platform does not report."""
    sample_metrics = monitor_samples.groupBy("session_id").agg(
        count("*").alias("sample_cnt"), *_sample_aggregates()
    )
    return sessions.join(sample_metrics, "session_id", "left").fillna(
        0, ["sample_cnt", "over_temp_cnt", "over_current_cnt"]
    )


def _sample_aggregates() -> list[Column]:
    return alias_columns(
        over_temp_cnt=F.sum("is_over_temp"),
        over_current_cnt=F.sum("is_over_current"),
        max_charging_power=F.max("charging_power"),
        max_temp_during_charge=F.max("max_cell_temp"),
    )


def aggregate_charging_daily(
    sessions: DataFrame, monitor_samples: DataFrame
) -> DataFrame:
    """Aggregate sessions per vehicle and plug-in date. Samples after midnight count towards the plug-in date."""
    is_fast_charge = col("avg_power") > FAST_CHARGE_KILOWATTS
    group_keys = [col("plug_in_date").alias("stat_date"), "vin"]
    daily = (
        sessions.filter(all_not_null("vin", "plug_in_date"))
        .groupBy(*group_keys)
        .agg(
            *build_partial_means(power="avg_power", minutes="charge_duration_min"),
            *alias_columns(
                charge_session_cnt=count("*"),
                completed_session_cnt=count_matching("session_status", "COMPLETED"),
                abnormal_session_cnt=count_matching("session_status", "ABNORMAL"),
                fast_charge_cnt=count_if(is_fast_charge),
                slow_charge_cnt=count_if(~is_fast_charge),
                total_charged_energy=F.sum("charged_energy"),
                avg_charged_energy=avg("charged_energy"),
                avg_soc_gain=avg("soc_gain"),
            ),
        )
    )
    sample_metrics = monitor_samples.groupBy(*group_keys).agg(*_sample_aggregates())
    return daily.join(
        force_shuffle_join(sample_metrics), VEHICLE_DAY_KEYS, "left"
    ).withColumns(
        {
            "over_temp_cnt": fill_null("over_temp_cnt", 0),
            "over_current_cnt": fill_null("over_current_cnt", 0),
            "abnormal_rate": percent("abnormal_session_cnt", "charge_session_cnt"),
            "fast_charge_ratio": percent("fast_charge_cnt", "charge_session_cnt"),
            "total_charge_duration_min": col("minutes_sum"),
            "avg_charge_duration_min": finalize_mean("minutes").cast("bigint"),
            "avg_charging_power": finalize_mean("power"),
        }
    )


def aggregate_station_daily(
    sessions: DataFrame, stations: DataFrame, piles: DataFrame
) -> DataFrame:
    """Aggregate sessions per station and plug-in date. Peak-hour utilisation includes sessions started on earlier days."""
    valid_sessions = sessions.filter(
        all_not_null("station_id", "plug_in_date")
    ).withColumnRenamed("plug_in_date", "stat_date")
    daily = valid_sessions.groupBy(*STATION_DAY_KEYS).agg(
        *alias_columns(
            service_vehicle_cnt=count_distinct("vin"),
            total_session_cnt=count("*"),
            completed_session_cnt=count_matching("session_status", "COMPLETED"),
            abnormal_session_cnt=count_matching("session_status", "ABNORMAL"),
            total_charged_energy=total("charged_energy"),
            total_revenue=total("charged_amount"),
            total_charge_duration_hour=total(positive_or_null("charge_duration_min"))
            / 60,
            avg_charging_power=avg("avg_power"),
        )
    )
    peak_loads = compute_peak_hour_load(
        sessions,
        "station_id",
        "start_charge_time",
        "end_charge_time",
        valid_sessions,
        "stat_date",
    )
    station_attributes = enrich_stations(stations).select(
        col("dt").alias("stat_date"),
        "station_id",
        "station_name",
        "province",
        "city",
        "pile_count",
    )
    faulty_pile_counts = (
        piles.filter(col("status") == FAULTY_PILE_STATUS)
        .groupBy(col("dt").alias("stat_date"), "station_id")
        .agg(count("*").alias("fault_pile_cnt"))
    )
    return (
        daily.join(force_shuffle_join(peak_loads), STATION_DAY_KEYS, "left")
        .join(force_shuffle_join(station_attributes), STATION_DAY_KEYS, "left")
        .join(force_shuffle_join(faulty_pile_counts), STATION_DAY_KEYS, "left")
        .withColumns(
            {
                "fault_pile_cnt": fill_null("fault_pile_cnt", 0),
                "abnormal_rate": percent("abnormal_session_cnt", "total_session_cnt"),
                "avg_revenue_per_session": ratio("total_revenue", "total_session_cnt"),
                "avg_pile_utilization": percent(
                    "total_charge_duration_hour", positive_or_null("pile_count") * 24.0
                ),
                "peak_hour_utilization": percent(
                    col("busy_seconds") / HOUR, positive_or_null("pile_count")
                ),
            }
        )
        .drop("busy_seconds")
    )
