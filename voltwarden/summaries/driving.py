"""Driving summaries: daily and trailing-month metrics per vehicle, and daily metrics per city."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    first,
    last,
    lead,
    least,
    lit,
    sequence,
    struct,
    unix_date,
    when,
)

from voltwarden.dimensions.regions import province_code, with_region_name
from voltwarden.dimensions.vehicles import with_vehicle
from voltwarden.facts.driving import STATUS_POWERED_ON
from voltwarden.functions.aggregates import (
    TwoPhaseAggregates,
    count_matching,
    exact_sum,
    finalize_mean,
    percent,
    ratio,
    total,
)
from voltwarden.functions.columns import (
    UNKNOWN_KEY,
    to_flag,
    alias_columns,
    fill_null,
    all_not_null,
)
from voltwarden.functions.risk_types import PERFECT_SCORE, is_risk_type, penalty
from voltwarden.functions.times import MINUTE
from voltwarden.functions.units import (
    power_centiwatts,
    samples_to_minutes,
    centiwatts_to_kwh,
    tenths,
)
from voltwarden.operators.combine import align
from voltwarden.operators.sequences import (
    Fields,
    PairFunction,
    sessionize,
    within_seconds,
)
from voltwarden.operators.skew import force_shuffle_join
from voltwarden.sources.warehouse import TableSpec

RUNNING_DAILY = TableSpec(
    "vehicle_running_daily",
    "Mileage, time, trips, speed, energy, temperatures and data quality per vehicle and day.",
    """vin string, vehicle_sk string, model_name string, battery_type string, province_code string, city_code string,
    stat_date date, total_mileage double, driving_duration_min bigint, online_duration_min bigint, trip_count bigint,
    avg_speed double, max_speed double, energy_consumption_kwh double, avg_energy_per_100km double, avg_soc double,
    soc_consumption double, pure_electric_mileage double, hybrid_mileage double, fuel_mileage double,
    avg_voltage double, avg_current double, max_battery_temp double, avg_battery_temp double, max_motor_temp double,
    valid_record_cnt bigint, invalid_gps_cnt bigint, data_quality_score double""",
    day="stat_date",
)

BEHAVIOR_DAILY = TableSpec(
    "vehicle_behavior_daily",
    "Risk event counts and the driving score per vehicle and day.",
    """vin string, vehicle_sk string, stat_date date, total_risk_event_cnt bigint, hard_brake_cnt bigint,
    hard_accel_cnt bigint, sharp_turn_cnt bigint, speeding_cnt bigint, fatigue_driving_cnt bigint,
    unbuckled_cnt bigint, high_risk_cnt bigint, medium_risk_cnt bigint, low_risk_cnt bigint, max_g_value double,
    max_acceleration double, max_speed_value double, driving_score double, risk_event_per_100km double""",
    day="stat_date",
)

RUNNING_TRAILING = TableSpec(
    "vehicle_running_30d",
    "Mileage, energy, driving score and battery health per vehicle over a day and the 30 before it.",
    """vin string, vehicle_sk string, model_name string, stat_date date, total_mileage_30d double,
    total_driving_duration_min bigint, active_days bigint, avg_daily_mileage double, total_energy_consumption double,
    avg_energy_per_100km double, total_risk_event_cnt_30d bigint, avg_driving_score_30d double, soh_start double,
    soh_end double, soh_degradation double""",
    day="stat_date",
)

REGION_DAILY = TableSpec(
    "region_running_daily",
    "Driving, risk events and accidents per city of registration and day.",
    """province_code string, city_code string, province_name string, city_name string, stat_date date,
    active_vehicle_cnt bigint, online_vehicle_cnt bigint, total_mileage double, avg_mileage_per_vehicle double,
    total_driving_duration_hour double, total_risk_event_cnt bigint, risk_vehicle_cnt bigint,
    avg_driving_score double, accident_cnt bigint, accident_vehicle_cnt bigint""",
    day="stat_date",
)

SAFETY_DAILY = TableSpec(
    "vehicle_safety_daily",
    "Driving, battery, alarm and accident figures side by side, per vehicle and day.",
    """vin string, stat_date date, total_mileage double, driving_duration_min bigint, hard_brake_cnt bigint,
    speeding_cnt bigint, driving_score double, max_battery_temp double, is_thermal_risk int,
    battery_alarm_cnt bigint, accident_cnt bigint, worst_accident_level string""",
    day="stat_date",
)

VEHICLE_DAY_KEYS = ["stat_date", "vin"]
TRIP_GAP_SECONDS = 30 * MINUTE
LOOKBACK_DAYS = 30

# Maps each run mode to its mileage column.
MILEAGE_BY_RUN_MODE = {
    1: "pure_electric_mileage",
    2: "hybrid_mileage",
    3: "fuel_mileage",
}


def is_same_trip(before: Fields, sample: Fields) -> Column:
    """Return whether two consecutive samples are both powered on and within ``TRIP_GAP_SECONDS`` of each other."""
    both_powered_on = (before["vehicle_status"] == STATUS_POWERED_ON) & (
        sample["vehicle_status"] == STATUS_POWERED_ON
    )
    return both_powered_on & within_seconds("collect_time", TRIP_GAP_SECONDS)(
        before, sample
    )


def driven_tenths(before: Fields, sample: Fields) -> Column:
    """Return the odometer delta in tenths of a kilometre if the vehicle is moving. Negative deltas are kept."""
    return when(
        sample["speed"] > 0, tenths(sample["odometer"]) - tenths(before["odometer"])
    )


def _distance_in_run_mode(run_mode: int) -> PairFunction:
    return lambda before, sample: when(
        sample["run_mode"] == run_mode, driven_tenths(before, sample)
    )


def aggregate_running_daily(running_samples: DataFrame) -> DataFrame:
    """Aggregate driving telemetry per vehicle and day."""
    daily = sessionize(
        running_samples.withColumnRenamed("collect_date", "stat_date"),
        VEHICLE_DAY_KEYS,
        "collect_time",
        state=["vehicle_status", "run_mode", "speed", "odometer"],
        steps={
            "total_mileage": driven_tenths,
            **{
                name: _distance_in_run_mode(mode)
                for mode, name in MILEAGE_BY_RUN_MODE.items()
            },
            "trip_steps": lambda before, sample: to_flag(is_same_trip(before, sample)),
        },
        totals=TwoPhaseAggregates(
            sums={
                "switched_on": to_flag(col("vehicle_status") == STATUS_POWERED_ON),
                "power": power_centiwatts("total_voltage", "total_current"),
                "valid_gps": "is_valid_gps",
            },
            mins={"min_soc": "soc"},
            maxes={
                "max_soc": "soc",
                "max_speed": "speed",
                "max_battery_temp": "battery_temp",
                "max_motor_temp": "main_motor_temp",
            },
            means={
                "speed": when(col("speed") > 0, col("speed")),
                "soc": "soc",
                "voltage": "total_voltage",
                "current": tenths("total_current"),
                "battery_temp": "battery_temp",
            },
        ),
    )
    return daily.select(
        *VEHICLE_DAY_KEYS,
        "max_speed",
        "max_battery_temp",
        "max_motor_temp",
        *(
            (col(name) / 10).alias(name)
            for name in ["total_mileage", *MILEAGE_BY_RUN_MODE.values()]
        ),
        *alias_columns(
            driving_duration_min=samples_to_minutes("switched_on"),
            online_duration_min=samples_to_minutes("row_cnt"),
            # A trip with n samples has n - 1 consecutive pairs, so the difference is the number of trips.
            trip_count=col("switched_on") - col("trip_steps"),
            avg_speed=finalize_mean("speed"),
            energy_consumption_kwh=centiwatts_to_kwh("power"),
            avg_energy_per_100km=ratio(
                centiwatts_to_kwh("power"), col("total_mileage") / 10, per=100
            ),
            avg_soc=finalize_mean("soc"),
            soc_consumption=(tenths("max_soc") - tenths("min_soc")) / 10,
            avg_voltage=finalize_mean("voltage"),
            avg_current=finalize_mean("current") / 10,
            avg_battery_temp=finalize_mean("battery_temp"),
            valid_record_cnt="row_cnt",
            invalid_gps_cnt=col("row_cnt") - col("valid_gps"),
            data_quality_score=percent("valid_gps", "row_cnt"),
        ),
    )


def aggregate_behavior_daily(risk_events: DataFrame) -> DataFrame:
    """Count risk events and compute the driving score per vehicle and day. The score can be negative."""

    def count_events(risk_type: str) -> Column:
        return count_if(is_risk_type("risk_type", risk_type))

    return risk_events.groupBy(col("event_date").alias("stat_date"), "vin").agg(
        *alias_columns(
            total_risk_event_cnt=count("*"),
            hard_brake_cnt=count_events("HARD_BRAKE"),
            hard_accel_cnt=count_events("HARD_ACCEL"),
            sharp_turn_cnt=count_events("SHARP_TURN"),
            speeding_cnt=count_events("SPEEDING"),
            fatigue_driving_cnt=count_events("FATIGUE"),
            unbuckled_cnt=count_events("UNBUCKLED"),
            high_risk_cnt=count_matching("risk_level", "HIGH"),
            medium_risk_cnt=count_matching("risk_level", "MEDIUM"),
            low_risk_cnt=count_matching("risk_level", "LOW"),
            max_g_value=F.max("g_value"),
            max_acceleration=F.max("acceleration_g"),
            max_speed_value=F.max("max_speed"),
            driving_score=PERFECT_SCORE - F.sum(penalty("risk_type")),
        )
    )


def with_events_per_100km(
    behavior_daily: DataFrame, running_daily: DataFrame
) -> DataFrame:
    """Add the number of risk events per 100 km driven for each vehicle and day."""
    with_mileage = behavior_daily.join(
        force_shuffle_join(running_daily.select(*VEHICLE_DAY_KEYS, "total_mileage")),
        VEHICLE_DAY_KEYS,
        "left",
    )
    events_per_100km = ratio("total_risk_event_cnt", "total_mileage", per=100)
    return with_mileage.withColumn("risk_event_per_100km", events_per_100km).drop(
        "total_mileage"
    )


def aggregate_accidents_daily(accidents: DataFrame) -> DataFrame:
    """Count accidents per vehicle and day, excluding null dates. Null VINs are grouped into one row per day."""
    level = col("accident_level")
    worst_level = when(bool_or(level == "MAJOR"), "MAJOR").when(
        bool_or(level == "MINOR"), "MINOR"
    )
    return (
        accidents.filter(all_not_null("accident_date"))
        .groupBy(col("accident_date").alias("stat_date"), "vin")
        .agg(*alias_columns(accident_cnt=count("*"), worst_accident_level=worst_level))
    )


def aggregate_running_trailing(
    running_daily: DataFrame,
    behavior_daily: DataFrame,
    health_daily: DataFrame,
    report_dates: DataFrame,
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Aggregate each vehicle's active days over each date in ``report_dates`` and the preceding ``lookback_days``.

    Reads only daily summaries, not samples. ``last_active_date`` determines which vehicle dimension version applies.
    """
    scores = behavior_daily.select(
        *VEHICLE_DAY_KEYS, "total_risk_event_cnt", "driving_score"
    )
    daily = (
        running_daily.select(
            *VEHICLE_DAY_KEYS,
            "total_mileage",
            "driving_duration_min",
            "energy_consumption_kwh",
        )
        .join(force_shuffle_join(scores), VEHICLE_DAY_KEYS, "left")
        .join(
            force_shuffle_join(health_daily.select(*VEHICLE_DAY_KEYS, "avg_soh")),
            VEHICLE_DAY_KEYS,
            "left",
        )
    )
    # Fill the date gap after each active day with up to lookback_days null rows, so idle days also get a result.
    vehicle_window = Window.partitionBy("vin").orderBy(unix_date("stat_date"))
    idle_days = least(
        datediff(lead("stat_date").over(vehicle_window), "stat_date") - 1,
        lit(lookback_days),
    )
    gap_filled = (
        daily.withColumn("_idle", idle_days)
        .withColumn("_age", explode(sequence(lit(0), "_idle")))
        .select(
            "vin",
            *alias_columns(
                stat_date=date_add("stat_date", "_age"),
                ran=when(col("_age") == 0, struct("*")),
            ),
        )
    )
    active_row = col("ran")
    metrics = dict(
        last_active_date=F.max(active_row["stat_date"]),
        active_days=count(active_row["stat_date"]),
        mileage_tenths=F.sum(tenths(active_row["total_mileage"])),
        total_driving_duration_min=F.sum(active_row["driving_duration_min"]),
        total_energy_consumption=F.sum(active_row["energy_consumption_kwh"]),
        total_risk_event_cnt_30d=F.sum(
            fill_null(active_row["total_risk_event_cnt"], 0)
        ),
        avg_driving_score_30d=avg(
            when(
                active_row["stat_date"].isNotNull(),
                fill_null(active_row["driving_score"], PERFECT_SCORE),
            )
        ),
        soh_start=first(active_row["avg_soh"], ignorenulls=True),
        soh_end=last(active_row["avg_soh"], ignorenulls=True),
    )
    trailing_window = vehicle_window.rangeBetween(-lookback_days, 0)
    trailing_summary = (
        gap_filled.select(
            *VEHICLE_DAY_KEYS,
            *(
                metric.over(trailing_window).alias(name)
                for name, metric in metrics.items()
            ),
        )
        .join(report_dates, "stat_date", "left_semi")
        .withColumn("total_mileage_30d", col("mileage_tenths") / 10)
    )
    return trailing_summary.select(
        "*",
        *alias_columns(
            avg_daily_mileage=ratio("total_mileage_30d", "active_days"),
            avg_energy_per_100km=ratio(
                "total_energy_consumption", "total_mileage_30d", per=100
            ),
            soh_degradation=col("soh_end") - col("soh_start"),
        ),
    )


def road_days(
    running_daily: DataFrame, behavior_daily: DataFrame, accidents: DataFrame
) -> DataFrame:
    """Return one row per vehicle and day with samples, risk events or accidents. Missing metrics are null."""
    return align(
        VEHICLE_DAY_KEYS,
        running_daily.select(
            *VEHICLE_DAY_KEYS,
            "trip_count",
            "total_mileage",
            "driving_duration_min",
            "energy_consumption_kwh",
        ),
        behavior_daily.select(
            *VEHICLE_DAY_KEYS, "total_risk_event_cnt", "driving_score"
        ),
        aggregate_accidents_daily(accidents).select(*VEHICLE_DAY_KEYS, "accident_cnt"),
    )


def mean_driving_score() -> Column:
    """Average the driving score over ``road_days`` rows. Days with samples but no risk events get ``PERFECT_SCORE``."""
    return avg(
        coalesce("driving_score", when(all_not_null("trip_count"), PERFECT_SCORE))
    )


def aggregate_region_daily(
    vehicle_daily: DataFrame, vehicles: DataFrame, regions: DataFrame
) -> DataFrame:
    """Aggregate ``road_days`` rows by date and each vehicle's city of registration as of that date."""
    city_daily = (
        with_vehicle(vehicle_daily, vehicles, "stat_date")
        .groupBy("stat_date", fill_null("city_code", UNKNOWN_KEY).alias("city_code"))
        .agg(
            *alias_columns(
                online_vehicle_cnt=count("trip_count"),
                active_vehicle_cnt=count_if(col("trip_count") > 0),
                total_mileage=fill_null(exact_sum("total_mileage"), 0.0),
                total_driving_duration_hour=total("driving_duration_min") / 60,
                total_risk_event_cnt=total("total_risk_event_cnt"),
                risk_vehicle_cnt=count("total_risk_event_cnt"),
                avg_driving_score=mean_driving_score(),
                accident_cnt=total("accident_cnt"),
                accident_vehicle_cnt=count_if(all_not_null("vin", "accident_cnt")),
            )
        )
        .withColumns(
            {
                "province_code": province_code("city_code"),
                "avg_mileage_per_vehicle": ratio("total_mileage", "active_vehicle_cnt"),
            }
        )
    )
    with_province = with_region_name(
        city_daily, regions, "province_code", "0000", "province_name"
    )
    return with_region_name(with_province, regions, "city_code", "00", "city_name")


def build_safety_daily(
    running_daily: DataFrame,
    behavior_daily: DataFrame,
    health_daily: DataFrame,
    alarm_daily: DataFrame,
    accidents: DataFrame,
) -> DataFrame:
    """Build a wide table with one row for each vehicle and day present in any input."""
    daily = align(
        VEHICLE_DAY_KEYS,
        running_daily.select(
            *VEHICLE_DAY_KEYS, "total_mileage", "driving_duration_min"
        ),
        behavior_daily.select(
            *VEHICLE_DAY_KEYS, "hard_brake_cnt", "speeding_cnt", "driving_score"
        ),
        health_daily.select(
            *VEHICLE_DAY_KEYS,
            col("max_temp_value").alias("max_battery_temp"),
            "is_thermal_risk",
        ),
        alarm_daily.select(
            *VEHICLE_DAY_KEYS, col("battery_fault_cnt").alias("battery_alarm_cnt")
        ),
        aggregate_accidents_daily(accidents.filter(all_not_null("vin"))),
    )
    count_columns = [name for name in daily.columns if name.endswith("_cnt")]
    return daily.fillna(0, count_columns).fillna(PERFECT_SCORE, ["driving_score"])
