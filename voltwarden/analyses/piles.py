"""Charging pile safety analyses: reported incidents and connector temperatures."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    last,
    max_by,
    struct,
    trunc,
    when,
)

from voltwarden.facts.charging import CHARGING_STATUSES, CHARGING_TEMP_LIMIT
from voltwarden.facts.samples import SAMPLE_KEY
from voltwarden.functions.aggregates import count_matching, percent
from voltwarden.functions.columns import (
    alias_columns,
    fill_null,
    fill_unknown,
    all_not_null,
)
from voltwarden.functions.times import from_epoch_millis, utc_day
from voltwarden.operators.combine import align
from voltwarden.operators.versions import latest
from voltwarden.sources import logs
from voltwarden.sources.inputs import PLUG_IN, PULL_OUT

INCIDENT_TYPES = (
    "OVER_TEMP",
    "OVER_CURRENT",
    "DISCONNECT",
    "POOR_CONTACT",
    "ABNORMAL_STOP",
)
PILE_MONTH_KEY = ["pile_id", "month_start"]


def aggregate_monthly_incidents(events: DataFrame, piles: DataFrame) -> DataFrame:
    """Count each pile's monthly incidents by type and per 100 plug-ins, deduplicating redelivered events.

    Any event other than a plug-in or pull-out is an incident. Pile attributes come from the pile's latest snapshot
    as of month end, and are null if there is none.
    """
    is_incident = ~fill_null(col("event_type").isin(PLUG_IN, PULL_OUT), False)
    incident_cnt = count_if(is_incident)
    plug_in_cnt = count_matching("event_type", PLUG_IN)
    metrics = dict(
        plug_in_cnt=plug_in_cnt,
        incident_cnt=incident_cnt,
        incident_vehicle_cnt=count_distinct(when(is_incident, col("vin"))),
        **{
            f"{incident_type.lower()}_cnt": count_matching("event_type", incident_type)
            for incident_type in INCIDENT_TYPES
        },
        other_cnt=incident_cnt - count_matching("event_type", *INCIDENT_TYPES),
        incidents_per_100_plug_ins=percent(incident_cnt, plug_in_cnt),
    )
    monthly_stats = (
        events.filter(all_not_null("event_time"))
        .select("pile_id", "vin", "event_time", "event_type")
        .distinct()
        .groupBy(
            *alias_columns(
                pile_id=fill_unknown("pile_id"),
                month_start=trunc(utc_day("event_time"), "month"),
            )
        )
        .agg(*alias_columns(**metrics))
    )
    pile_attributes = struct("station_id", "operator_name", "pile_type")
    snapshots_by_month = piles.groupBy(
        "pile_id", trunc("dt", "month").alias("month_start")
    )
    timeline = align(
        PILE_MONTH_KEY,
        monthly_stats,
        snapshots_by_month.agg(max_by(pile_attributes, "dt").alias("pile")),
    )
    forward_filled_attributes = last("pile", ignorenulls=True).over(
        Window.partitionBy("pile_id").orderBy("month_start")
    )
    enriched_stats = timeline.withColumn("pile", forward_filled_attributes)
    return enriched_stats.filter(all_not_null("plug_in_cnt")).select(
        *PILE_MONTH_KEY, "pile.*", *metrics
    )


def extract_connector_readings(log_lines: DataFrame) -> DataFrame:
    """Extract charging samples with a connector temperature from the logs, keeping the latest report per sample."""
    reports = logs.parse_vehicle_reports(log_lines).select(
        "log_id",
        "common.vin",
        "vehicle.charge_status",
        "charging.chg_temp",
        *alias_columns(
            collect_time=from_epoch_millis("common.collect_time"),
            receive_time=logs.receive_time(),
            cell_temp=array_max(logs.flatten_pack_readings("temps")),
        ),
    )
    latest_reports = latest(
        reports.filter(all_not_null(*SAMPLE_KEY)),
        SAMPLE_KEY,
        ["receive_time", "log_id"],
    )
    return latest_reports.filter(
        col("charge_status").isin(*CHARGING_STATUSES) & all_not_null("chg_temp")
    )


def compute_daily_connector_stats(readings: DataFrame) -> DataFrame:
    """Aggregate connector and cell temperatures and over-temperature counts by vehicle, ``charger_id`` and day."""
    is_connector_over_temp, is_cell_over_temp = (
        col(name) > CHARGING_TEMP_LIMIT for name in ("chg_temp", "cell_temp")
    )
    peak_sort_key = struct((-col("chg_temp")).alias("coolness"), "collect_time")
    return readings.groupBy(
        "vin",
        *alias_columns(
            charger_id=fill_unknown("charger_id"), stat_date=utc_day("collect_time")
        ),
    ).agg(
        *alias_columns(
            sample_cnt=count("*"),
            max_connector_temp=F.max("chg_temp"),
            avg_connector_temp=avg("chg_temp"),
            peak_time=F.min(peak_sort_key)["collect_time"],
            max_cell_temp=F.max("cell_temp"),
            connector_over_temp_cnt=count_if(is_connector_over_temp),
            cell_over_temp_cnt=count_if(is_cell_over_temp),
            over_temp_cnt=count_if(is_connector_over_temp | is_cell_over_temp),
        )
    )
