"""Incident response summaries: daily alarm, work order and complaint metrics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, count_if, when

from voltwarden.facts.alarms import FAULT_CATEGORIES
from voltwarden.functions.aggregates import (
    count_matching,
    percent,
    positive_or_null,
    total,
)
from voltwarden.functions.columns import (
    unpivot_columns,
    to_flag,
    alias_columns,
    fill_null,
    all_not_null,
)
from voltwarden.functions.times import utc_day
from voltwarden.functions.units import samples_to_minutes
from voltwarden.operators.skew import force_shuffle_join
from voltwarden.operators.statistics import exact_median
from voltwarden.sources.warehouse import TableSpec
from voltwarden.summaries.driving import VEHICLE_DAY_KEYS

ALARM_DAILY = TableSpec(
    "vehicle_alarm_daily",
    "Alarms by level and category, and the work orders raised, per vehicle and day.",
    """vin string, vehicle_sk string, model_name string, stat_date date, total_alarm_cnt bigint,
    level_1_alarm_cnt bigint, level_2_alarm_cnt bigint, level_3_alarm_cnt bigint, safety_related_alarm_cnt bigint,
    battery_fault_cnt bigint, motor_fault_cnt bigint, vehicle_fault_cnt bigint, other_fault_cnt bigint,
    unique_fault_code_cnt bigint, alarm_duration_min bigint, first_alarm_time timestamp, last_alarm_time timestamp,
    workorder_created_cnt bigint""",
    day="stat_date",
)

RESPONSE_DAILY = TableSpec(
    "alarm_response_daily",
    "Work order flow, backlog, service targets, outcomes and satisfaction per day.",
    """stat_date date, total_workorder_cnt bigint, new_workorder_cnt bigint, closed_workorder_cnt bigint,
    pending_workorder_cnt bigint, high_priority_cnt bigint, avg_response_lag_sec double,
    median_response_lag_sec double, response_sla_compliance_cnt bigint, response_sla_rate double,
    avg_handle_duration_hour double, handle_sla_compliance_cnt bigint, handle_sla_rate double, timeout_cnt bigint,
    resolved_cnt bigint, resolve_rate double, false_alarm_cnt bigint, false_alarm_rate double,
    remote_guide_cnt bigint, onsite_rescue_cnt bigint, avg_feedback_score double, high_score_cnt bigint,
    satisfaction_rate double""",
    day="stat_date",
)

COMPLAINT_DAILY = TableSpec(
    "complaint_daily",
    "Complaint flow, backlog, types, service targets, satisfaction and compensation per day.",
    """stat_date date, total_complaint_cnt bigint, new_complaint_cnt bigint, closed_complaint_cnt bigint,
    pending_complaint_cnt bigint, brake_fail_cnt bigint, fire_cnt bigint, noise_cnt bigint, battery_decay_cnt bigint,
    other_cnt bigint, high_severity_cnt bigint, medium_severity_cnt bigint, low_severity_cnt bigint,
    quality_issue_confirm_cnt bigint, quality_issue_rate double, avg_response_lag_hour double,
    response_sla_compliance_cnt bigint, response_sla_rate double, avg_handle_duration_day double,
    handle_sla_compliance_cnt bigint, handle_sla_rate double, avg_satisfaction_score double,
    high_satisfaction_cnt bigint, satisfaction_rate double, escalated_cnt bigint, escalation_rate double,
    compensation_cnt bigint, total_compensation_amount double""",
    day="stat_date",
)

# SLA thresholds. Response limits are inclusive; handling limits are exclusive.
ALARM_RESPONSE_SECONDS = 300
ALARM_HANDLING_HOURS = 24
COMPLAINT_RESPONSE_HOURS = 2
COMPLAINT_HANDLING_DAYS = 7
SATISFIED_SCORE = 4

COMPLAINT_TYPES = ("BRAKE_FAIL", "FIRE", "NOISE", "BATTERY_DECAY")
SEVERITIES = ("HIGH", "MEDIUM", "LOW")


def aggregate_alarms_daily(alarms: DataFrame) -> DataFrame:
    """Count alarms per vehicle and day. Codes missing from the fault dictionary count as other faults."""
    categories = FAULT_CATEGORIES.values()
    return alarms.groupBy(col("alarm_date").alias("stat_date"), "vin").agg(
        *(
            count_matching("fault_level", level).alias(f"level_{level}_alarm_cnt")
            for level in (1, 2, 3)
        ),
        *(
            count_matching("fault_category", name).alias(f"{name.lower()}_fault_cnt")
            for name in categories
        ),
        *alias_columns(
            total_alarm_cnt=count("*"),
            other_fault_cnt=count("*") - count_matching("fault_category", *categories),
            safety_related_alarm_cnt=count_matching("is_safety_related", 1),
            unique_fault_code_cnt=count_distinct("fault_hex_code"),
            alarm_duration_min=samples_to_minutes(count_distinct("alarm_time")),
            first_alarm_time=F.min("alarm_time"),
            last_alarm_time=F.max("alarm_time"),
        ),
    )


def with_workorders_created(alarm_daily: DataFrame, workorders: DataFrame) -> DataFrame:
    """Add the number of work orders created per vehicle and day."""
    workorder_counts = workorders.groupBy(
        col("create_date").alias("stat_date"), "vin"
    ).agg(count("*").alias("workorder_created_cnt"))
    return alarm_daily.join(
        force_shuffle_join(workorder_counts), VEHICLE_DAY_KEYS, "left"
    ).fillna({"workorder_created_cnt": 0})


def _aggregate_case_flow(
    cases: DataFrame, open_date_col: str, case_type: str, **metrics: Column
) -> DataFrame:
    """Return case counts and the end-of-day backlog for each day on which cases were opened or closed.

    ``metrics`` are aggregated over each day's new cases. The backlog is a running total over the daily rows, so
    processing cost does not depend on how long a case stays open.
    """
    new_count_col, closed_count_col, pending_count_col = (
        f"{state}_{case_type}_cnt" for state in ("new", "closed", "pending")
    )
    close_date = utc_day("close_time")
    is_open_event = col("_event") == "opening"
    # Cases closed by the end of their open date never enter the backlog.
    backlog_flag = to_flag(fill_null(close_date > col(open_date_col), True))
    # Populate the case columns only on the open event to avoid double counting.
    events = (
        cases.filter(all_not_null(open_date_col))
        .select(
            "*",
            unpivot_columns(
                "_event", "stat_date", opening=open_date_col, closing=close_date
            ),
        )
        .filter(all_not_null("stat_date"))
        .select(
            "stat_date",
            when(is_open_event, backlog_flag).otherwise(-backlog_flag).alias("_change"),
            *(when(is_open_event, col(name)).alias(name) for name in cases.columns),
        )
    )
    daily = events.groupBy("stat_date").agg(
        count(open_date_col).alias(new_count_col),
        count_if(~all_not_null(open_date_col)).alias(closed_count_col),
        *alias_columns(_change=F.sum("_change"), **metrics),
    )
    backlog = F.sum("_change").over(Window.orderBy("stat_date"))
    return daily.withColumns(
        {
            pending_count_col: backlog,
            f"total_{case_type}_cnt": col(closed_count_col) + backlog,
        }
    ).drop("_change")


def aggregate_response_daily(workorders: DataFrame) -> DataFrame:
    """Aggregate work orders per day. Rates and means use the latest state of the orders created that day."""
    handling_hours = col("handle_duration_hour")
    is_satisfied = col("feedback_score") >= SATISFIED_SCORE
    daily = _aggregate_case_flow(
        workorders,
        "create_date",
        "workorder",
        high_priority_cnt=count_matching("priority", "HIGH"),
        response_sla_compliance_cnt=count_if(
            col("response_lag_sec") <= ALARM_RESPONSE_SECONDS
        ),
        handle_sla_compliance_cnt=count_if(handling_hours < ALARM_HANDLING_HOURS),
        timeout_cnt=count_if(handling_hours >= ALARM_HANDLING_HOURS),
        resolved_cnt=count_matching("is_resolved", 1),
        false_alarm_cnt=count_matching("handle_result", "FALSE_ALARM"),
        remote_guide_cnt=count_matching("handle_result", "REMOTE"),
        onsite_rescue_cnt=count_matching("handle_result", "ONSITE"),
        high_score_cnt=count_if(is_satisfied),
        avg_response_lag_sec=avg("response_lag_sec"),
        avg_handle_duration_hour=avg(handling_hours),
        avg_feedback_score=avg("feedback_score"),
        satisfaction_rate=percent(count_if(is_satisfied), count("feedback_score")),
    )
    response_lags = workorders.withColumnRenamed("create_date", "stat_date")
    median_lags = exact_median(
        response_lags, ["stat_date"], "response_lag_sec", "median_response_lag_sec"
    )
    return daily.join(median_lags, "stat_date", "left").withColumns(
        {
            "response_sla_rate": percent(
                "response_sla_compliance_cnt", "new_workorder_cnt"
            ),
            "handle_sla_rate": percent(
                "handle_sla_compliance_cnt", "new_workorder_cnt"
            ),
            "resolve_rate": percent("resolved_cnt", "new_workorder_cnt"),
            "false_alarm_rate": percent("false_alarm_cnt", "new_workorder_cnt"),
        }
    )


def aggregate_complaints_daily(complaints: DataFrame) -> DataFrame:
    """Aggregate complaints per day. Rates and means use the latest state of the complaints submitted that day."""
    is_satisfied = col("user_satisfaction") >= SATISFIED_SCORE
    return _aggregate_case_flow(
        complaints,
        "submit_date",
        "complaint",
        **{
            f"{name.lower()}_cnt": count_matching("complaint_type", name)
            for name in COMPLAINT_TYPES
        },
        **{
            f"{name.lower()}_severity_cnt": count_matching("severity_level", name)
            for name in SEVERITIES
        },
        other_cnt=count("submit_date")
        - count_matching("complaint_type", *COMPLAINT_TYPES),
        quality_issue_confirm_cnt=count_matching("is_quality_issue", 1),
        response_sla_compliance_cnt=count_if(
            col("response_lag_hour") <= COMPLAINT_RESPONSE_HOURS
        ),
        handle_sla_compliance_cnt=count_if(
            col("handle_duration_day") < COMPLAINT_HANDLING_DAYS
        ),
        high_satisfaction_cnt=count_if(is_satisfied),
        escalated_cnt=count_matching("is_escalated", 1),
        compensation_cnt=count(positive_or_null("compensation_amount")),
        total_compensation_amount=total(positive_or_null("compensation_amount")),
        avg_response_lag_hour=avg("response_lag_hour"),
        avg_handle_duration_day=avg("handle_duration_day"),
        avg_satisfaction_score=avg("user_satisfaction"),
        satisfaction_rate=percent(count_if(is_satisfied), count("user_satisfaction")),
    ).withColumns(
        {
            "quality_issue_rate": percent(
                "quality_issue_confirm_cnt", "new_complaint_cnt"
            ),
            "response_sla_rate": percent(
                "response_sla_compliance_cnt", "new_complaint_cnt"
            ),
            "handle_sla_rate": percent(
                "handle_sla_compliance_cnt", "new_complaint_cnt"
            ),
            "escalation_rate": percent("escalated_cnt", "new_complaint_cnt"),
        }
    )
