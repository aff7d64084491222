"""Weekly, monthly and quarterly rollups, and cumulative totals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    last_day,
    lit,
    trunc,
    when,
)

from voltwarden.dimensions.vehicles import with_vehicle
from voltwarden.functions.aggregates import (
    count_matching,
    exact_sum,
    percent,
    positive_or_null,
    ratio,
    total,
)
from voltwarden.functions.columns import (
    unpivot_columns,
    alias_columns,
    fill_null,
    fill_unknown,
    all_not_null,
)
from voltwarden.functions.risk_types import penalty
from voltwarden.functions.times import HOUR, MINUTE, whole_seconds_between
from voltwarden.functions.units import tenths
from voltwarden.operators.combine import align, union_by_name
from voltwarden.operators.history import with_active_version_count
from voltwarden.operators.skew import Salting
from voltwarden.operators.statistics import top_n_per_group
from voltwarden.session import materialize
from voltwarden.summaries.charging import with_session_metrics
from voltwarden.summaries.driving import VEHICLE_DAY_KEYS
from voltwarden.summaries.response import ALARM_RESPONSE_SECONDS

TIMELY_CLOSURE_SECONDS = 48 * HOUR
TIMELY_ARRIVAL_SECONDS = 30 * MINUTE


def _month_start(date_column: str) -> Column:
    return trunc(date_column, "month").alias("month_start")


def _model_name_or_unknown() -> Column:
    return fill_unknown("model_name").alias("model_name")


def aggregate_running_by_period(
    running_days: DataFrame, vehicles: DataFrame
) -> DataFrame:
    """Roll up daily running metrics by week, month and quarter at vehicle, model, city, province and fleet grain."""
    periods = {name: trunc("stat_date", name) for name in ("WEEK", "MONTH", "QUARTER")}
    grains = dict(
        VEHICLE="vin",
        MODEL="model_name",
        CITY="city_code",
        PROVINCE="province_code",
        FLEET=lit("ALL"),
    )
    sums = alias_columns(
        vehicle_days=F.sum("vehicle_days"),
        total_mileage=exact_sum("total_mileage"),
        driving_duration_min=F.sum("driving_duration_min"),
        energy_kwh=F.sum("energy_kwh"),
    )
    # Pre-aggregate per vehicle and period before exploding into one row per grain.
    per_vehicle = (
        with_vehicle(running_days, vehicles, "stat_date")
        .select("*", unpivot_columns("period_type", "period_start", **periods))
        .withColumns(
            {"vehicle_days": lit(1), "energy_kwh": col("energy_consumption_kwh")}
        )
        .groupBy(
            "period_type",
            "period_start",
            "vin",
            "model_name",
            "city_code",
            "province_code",
        )
        .agg(*sums, F.max("max_speed").alias("max_speed"))
    )
    return (
        per_vehicle.select("*", unpivot_columns("grain", "member", **grains))
        .groupBy(
            "period_type",
            "period_start",
            "grain",
            fill_unknown("member").alias("member"),
        )
        .agg(
            count_distinct("vin").alias("vehicle_cnt"),
            *sums,
            ratio(F.sum("energy_kwh"), exact_sum("total_mileage"), per=100).alias(
                "energy_per_100km"
            ),
            F.max("max_speed").alias("max_speed"),
        )
    )


def compute_cumulative_totals(
    running_days: DataFrame, behavior_days: DataFrame
) -> DataFrame:
    """Compute each vehicle's cumulative totals as of every day on which it ran or had a risk event."""
    daily_metrics = align(
        VEHICLE_DAY_KEYS,
        running_days.select(
            *VEHICLE_DAY_KEYS,
            "total_mileage",
            "driving_duration_min",
            "energy_consumption_kwh",
        ),
        behavior_days.select(*VEHICLE_DAY_KEYS, "total_risk_event_cnt"),
    )
    cumulative_window = (
        Window.partitionBy("vin")
        .orderBy("stat_date")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )

    def cumulative_sum(column: Column | str) -> Column:
        return fill_null(F.sum(column).over(cumulative_window), 0)

    return daily_metrics.select(
        "vin",
        "stat_date",
        *alias_columns(
            first_date=F.min("stat_date").over(cumulative_window),
            active_days_td=count("driving_duration_min").over(cumulative_window),
            mileage_td=cumulative_sum(tenths("total_mileage")) / 10,
            driving_min_td=cumulative_sum("driving_duration_min"),
            energy_kwh_td=cumulative_sum("energy_consumption_kwh"),
            risk_event_cnt_td=cumulative_sum("total_risk_event_cnt"),
        ),
    )


def aggregate_accidents_by_month(
    accidents: DataFrame, running_days: DataFrame, vehicles: DataFrame
) -> DataFrame:
    """Aggregate accidents by month and model, with rates based on month-end fleet size and distance driven."""
    dated_accidents = accidents.filter(all_not_null("accident_date")).select(
        "vin",
        col("accident_date").alias("stat_date"),
        "report_id",
        "accident_level",
        "is_fire",
        "casualties",
    )
    monthly_metrics = (
        with_vehicle(
            union_by_name(
                dated_accidents, running_days.select(*VEHICLE_DAY_KEYS, "total_mileage")
            ),
            vehicles,
            "stat_date",
        )
        .groupBy(_month_start("stat_date"), _model_name_or_unknown())
        .agg(
            *alias_columns(
                accident_cnt=count("report_id"),
                minor_cnt=count_matching("accident_level", "MINOR"),
                major_cnt=count_matching("accident_level", "MAJOR"),
                fire_cnt=count_matching("is_fire", 1),
                casualty_cnt=total("casualties"),
                total_mileage=fill_null(exact_sum("total_mileage"), 0.0),
            )
        )
        .withColumn("month_end", last_day("month_start"))
    )
    vehicle_versions = vehicles.select(
        _model_name_or_unknown(), "start_date", "end_date"
    )
    return with_active_version_count(
        monthly_metrics, vehicle_versions, "month_end", "vehicle_cnt", by=["model_name"]
    ).select(
        "month_start",
        "model_name",
        "accident_cnt",
        "minor_cnt",
        "major_cnt",
        "fire_cnt",
        "casualty_cnt",
        "vehicle_cnt",
        "total_mileage",
        ratio("accident_cnt", "vehicle_cnt", per=10_000).alias(
            "accidents_per_10k_vehicles"
        ),
        ratio("accident_cnt", positive_or_null("total_mileage"), per=1_000_000).alias(
            "accidents_per_million_km"
        ),
    )


def rank_risk_vehicles_by_month(
    behavior: DataFrame, vehicles: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` vehicles by driving penalty points for each month and model, including ties."""
    daily_penalties = behavior.groupBy("event_date", "vin").agg(
        *alias_columns(event_cnt=count("*"), penalty=F.sum(penalty("risk_type")))
    )
    monthly_penalties = (
        with_vehicle(daily_penalties, vehicles, "event_date")
        .groupBy(_month_start("event_date"), _model_name_or_unknown(), "vin")
        .agg(*alias_columns(event_cnt=F.sum("event_cnt"), penalty=F.sum("penalty")))
    )
    return top_n_per_group(
        monthly_penalties.filter("penalty > 0"),
        ["month_start", "model_name"],
        "penalty",
        top_n,
        "risk_rank",
    )


def aggregate_charging_by_month(
    sessions: DataFrame, monitor: DataFrame, **grains: str
) -> DataFrame:
    """Aggregate monthly charging reliability and peak temperature. ``grains`` maps each grain to a session column."""
    is_successful = col("session_status").isin("COMPLETED", "PAID")
    return (
        with_session_metrics(sessions.filter(all_not_null("plug_in_date")), monitor)
        .select("*", unpivot_columns("grain", "entity_id", **grains))
        .filter(all_not_null("entity_id"))
        .groupBy("grain", "entity_id", _month_start("plug_in_date"))
        .agg(
            *alias_columns(
                session_cnt=count("*"),
                abnormal_cnt=F.sum("is_abnormal_stop"),
                abnormal_rate=percent(F.sum("is_abnormal_stop"), count("*")),
                success_rate=percent(count_if(is_successful), count("*")),
                avg_charge_duration_min=avg(
                    when(is_successful, col("charge_duration_min"))
                ),
                total_charged_energy=F.sum("charged_energy"),
                max_temp=F.max("max_temp_during_charge"),
            )
        )
    )


def aggregate_complaints_by_month(
    complaints: DataFrame, vehicles: DataFrame
) -> DataFrame:
    """Aggregate monthly complaints overall and by model, province and type, with open counts and on-time closures."""
    grains = dict(
        ALL=lit("ALL"), MODEL="model_name", PROVINCE="province", TYPE="complaint_type"
    )
    timely_count = count_if(
        whole_seconds_between("submit_time", "close_time") <= TIMELY_CLOSURE_SECONDS
    )
    dated_complaints = materialize(complaints.filter(all_not_null("submit_date")))
    return (
        with_vehicle(
            dated_complaints,
            vehicles,
            "submit_date",
            Salting.of(dated_complaints, "vin", "complaint_id"),
        )
        .select("*", unpivot_columns("grain", "member", **grains))
        .groupBy(
            _month_start("submit_date"), "grain", fill_unknown("member").alias("member")
        )
        .agg(
            *alias_columns(
                new_cnt=count("*"),
                open_cnt=count_if(~all_not_null("close_time")),
                timely_cnt=timely_count,
                timely_rate=percent(timely_count, count("*")),
                avg_handle_duration_day=avg("handle_duration_day"),
            )
        )
    )


def aggregate_teams_by_quarter(workorders: DataFrame) -> DataFrame:
    """Aggregate work order volume, response time and arrival time by rescue team and quarter."""
    is_within_sla = col("response_lag_sec") <= ALARM_RESPONSE_SECONDS
    arrival_seconds = whole_seconds_between("create_time_wo", "rescue_arrive_time")
    return (
        workorders.filter(all_not_null("create_date"))
        .groupBy(
            *alias_columns(
                rescue_team_id=fill_unknown("rescue_team_id"),
                quarter_start=trunc("create_date", "quarter"),
            )
        )
        .agg(
            *alias_columns(
                workorder_cnt=count("*"),
                avg_response_min=avg("response_lag_sec") / MINUTE,
                missed_cnt=count_if(~is_within_sla),
                response_sla_rate=percent(count_if(is_within_sla), count("*")),
                rescue_cnt=count(arrival_seconds),
                avg_arrival_min=avg(arrival_seconds) / MINUTE,
                late_arrival_rate=percent(
                    count_if(arrival_seconds > TIMELY_ARRIVAL_SECONDS),
                    count(arrival_seconds),
                ),
            )
        )
    )
