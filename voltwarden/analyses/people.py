"""User analyses: driving risk by driver profile and app feedback."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_size, col, count, count_distinct, count_if, when

from voltwarden.dimensions.vehicles import with_vehicle
from voltwarden.functions.aggregates import count_matching, ratio, total
from voltwarden.functions.columns import (
    UNKNOWN,
    is_non_empty,
    alias_columns,
    all_not_null,
)
from voltwarden.functions.times import utc_day
from voltwarden.operators.combine import union_by_name
from voltwarden.operators.history import join_version, versions_on


def aggregate_risk_by_profile(
    behavior: DataFrame, accidents: DataFrame, vehicles: DataFrame, users: DataFrame
) -> DataFrame:
    """Aggregate risk events and accidents by the user's age group and license level as of the event date.

    Risk events are attributed to the driver. Accident reports have no user ID, so they are attributed to the owner.
    """
    event_counts = behavior.groupBy("user_id", col("event_date").alias("day")).agg(
        *alias_columns(
            events=count("*"), high_risk=count_matching("risk_level", "HIGH")
        )
    )
    owner_accidents = with_vehicle(accidents, vehicles, "accident_date").select(
        "report_id", *alias_columns(user_id="owner_id", day="accident_date")
    )
    profiles = users.select(
        "user_id", "start_date", "end_date", "age_group", "license_level"
    )
    current_profiles = versions_on(profiles).select(
        "age_group", "license_level", "end_date"
    )
    user_cnt = count("end_date")
    event_cnt = total("events")
    accident_cnt = count("report_id")
    return (
        union_by_name(
            join_version(
                union_by_name(event_counts, owner_accidents), profiles, "user_id", "day"
            ),
            current_profiles,
        )
        .fillna(UNKNOWN, ["age_group", "license_level"])
        .groupBy("age_group", "license_level")
        .agg(
            *alias_columns(
                user_cnt=user_cnt,
                risk_event_cnt=event_cnt,
                high_risk_cnt=total("high_risk"),
                risk_user_cnt=count_distinct(
                    when(all_not_null("events"), col("user_id"))
                ),
                accident_cnt=accident_cnt,
                events_per_user=ratio(event_cnt, user_cnt),
                accidents_per_1000_users=ratio(accident_cnt, user_cnt, per=1000),
            )
        )
    )


def aggregate_daily_feedback(feedback: DataFrame) -> DataFrame:
    """Count app feedback, distinct users, distinct vehicles and media attachments by day, type and city."""
    return (
        feedback.filter(all_not_null("submit_time"))
        .fillna(UNKNOWN, ["feedback_type", "city"])
        .groupBy(utc_day("submit_time").alias("stat_date"), "feedback_type", "city")
        .agg(
            *alias_columns(
                feedback_cnt=count("*"),
                user_cnt=count_distinct("user_id"),
                vehicle_cnt=count_distinct("vin"),
                media_cnt=total(array_size("media_urls")),
                with_media_cnt=count_if(is_non_empty("media_urls")),
            )
        )
    )
