"""Fault analyses: threshold rule violations, component fault rates, repair costs and work order coverage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    array_size,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    explode_outer,
    greatest,
    lit,
    split,
    transform,
    trim,
)

from voltwarden.dimensions.vehicles import with_vehicle
from voltwarden.facts.alarms import SEVERE_LEVEL
from voltwarden.facts.battery import (
    reported_max_temp,
    reported_temp_spread,
    reported_voltage_spread,
)
from voltwarden.facts.samples import build_samples
from voltwarden.functions import units
from voltwarden.functions.aggregates import (
    count_matching,
    build_partial_means,
    percent,
    merge_partial_means,
    ratio,
    total,
)
from voltwarden.functions.columns import (
    unpivot_columns,
    alias_columns,
    fill_unknown,
    all_not_null,
)
from voltwarden.functions.times import HOUR, utc_day, whole_seconds_between
from voltwarden.operators.combine import union_by_name
from voltwarden.operators.skew import Salting, skew_aware_join
from voltwarden.session import materialize
from voltwarden.sources.inputs import last_snapshot_day


def build_rule_metrics() -> dict[str, Column]:
    """Map each metric available to threshold rules to its expression over raw telemetry."""
    return {
        "speed": col("speed"),
        "soc": units.percentage("soc"),
        "total_voltage": units.volts("total_voltage"),
        "abs_current": F.abs(units.amperes("total_current")),
        "max_temp": reported_max_temp(),
        "temp_diff": reported_temp_spread(),
        "voltage_diff": reported_voltage_spread(),
    }


def find_rule_violations(telemetry: DataFrame, rules: DataFrame) -> DataFrame:
    """Return one row per sample and violated rule, using the rules enabled on the sample's ingestion date."""
    metrics = build_rule_metrics()
    readings = build_samples(telemetry, **metrics).unpivot(
        ["vin", "collect_time", "etl_date"],
        list(metrics),
        "metric_name",
        "metric_value",
    )
    enabled_rules = rules.filter(col("enable_status") == 1).withColumnsRenamed(
        {"dt": "etl_date", "code": "rule_id"}
    )
    return (
        skew_aware_join(readings, enabled_rules, ["etl_date", "metric_name"], "inner")
        .filter("metric_value > threshold_value")
        .select(
            "vin",
            "collect_time",
            "rule_id",
            "metric_name",
            "metric_value",
            "threshold_value",
            "severity_level",
            "rule_version",
        )
    )


def compute_component_fault_rates(
    alarms: DataFrame, vehicle_master: DataFrame, vehicle_links: DataFrame
) -> DataFrame:
    """Compute fault rates by model, pack supplier, pack batch and motor supplier, using the latest snapshots.

    Models are attributed all faults, packs only battery faults, and motors only motor faults.
    """
    fleet = vehicle_master.filter(col("dt") == last_snapshot_day(vehicle_master))
    links = vehicle_links.filter(
        (col("dt") == last_snapshot_day(vehicle_links)) & all_not_null("vin")
    )
    packs = links.filter(col("kind") == "PACK")
    motors = links.filter(col("kind") == "MOTOR")

    def build_memberships(df: DataFrame, scope: str, **member_cols: str) -> DataFrame:
        return df.select(
            "vin",
            lit(scope).alias("scope"),
            unpivot_columns("grain", "member", **member_cols),
        )

    memberships = union_by_name(
        build_memberships(fleet, "ANY", MODEL="model_id"),
        build_memberships(
            packs,
            "BATTERY",
            PACK_SUPPLIER="battery_pack.supplier_id",
            PACK_BATCH="battery_pack.production_batch",
        ),
        build_memberships(motors, "MOTOR", MOTOR_SUPPLIER="motor.supplier_id"),
    )
    fault_counts = (
        alarms.withColumn("scope", explode(array(lit("ANY"), "fault_category")))
        .groupBy("vin", "scope")
        .agg(
            *alias_columns(
                faults=count("*"), severe=count_matching("fault_level", SEVERE_LEVEL)
            )
        )
    )
    return (
        memberships.withColumn("member", fill_unknown("member"))
        .distinct()
        .join(fault_counts, ["vin", "scope"], "left")
        .groupBy("grain", "member")
        .agg(
            *alias_columns(
                vehicle_cnt=count("*"),
                faulty_vehicle_cnt=count("faults"),
                fault_cnt=total("faults"),
                severe_cnt=total("severe"),
                faulty_rate=percent(count("faults"), count("*")),
                faults_per_vehicle=ratio(total("faults"), count("*")),
            )
        )
    )


def aggregate_repair_costs(repairs: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Aggregate completed repairs by model and spare part, splitting each order's cost equally among its parts."""
    parts = transform(split("repair_parts_list", ","), lambda part: trim(part))
    completed_repairs = materialize(
        repairs.filter(all_not_null("repair_start_time", "repair_end_time"))
    ).withColumns(
        {
            "start_day": utc_day("repair_start_time"),
            "spares": array_distinct(array_remove(parts, "")),
        }
    )
    return (
        with_vehicle(
            completed_repairs,
            vehicles,
            "start_day",
            Salting.of(completed_repairs, "vin", "order_id"),
        )
        .withColumn("cost_share", col("cost") / greatest(array_size("spares"), lit(1)))
        .withColumn("spare", explode_outer("spares"))
        .groupBy(
            *alias_columns(
                model_name=fill_unknown("model_name"), spare=fill_unknown("spare")
            )
        )
        .agg(
            *alias_columns(
                order_cnt=count("*"),
                vehicle_cnt=count_distinct("vin"),
                total_cost=total("cost_share"),
                avg_repair_hours=avg(
                    whole_seconds_between("repair_start_time", "repair_end_time")
                )
                / HOUR,
            )
        )
    )


def compute_workorder_coverage(alarms: DataFrame, workorders: DataFrame) -> DataFrame:
    """Count alarms with a work order and severe alarms without one per fault code, and compute the false alarm rate."""
    coded_alarms = alarms.filter(all_not_null("fault_hex_code")).select(
        "alarm_record_id", "fault_hex_code", "fault_level"
    )
    workorder_stats = workorders.groupBy("alarm_record_id").agg(
        *alias_columns(
            orders=count("*"),
            false_alarms=count_matching("handle_result", "FALSE_ALARM"),
        ),
        *build_partial_means(lag="response_lag_sec"),
    )
    is_severe = col("fault_level") == SEVERE_LEVEL
    return (
        coded_alarms.distinct()
        .join(workorder_stats, "alarm_record_id", "left")
        .groupBy("fault_hex_code")
        .agg(
            *alias_columns(
                alarm_cnt=count("*"),
                handled_cnt=count("orders"),
                severe_cnt=count_if(is_severe),
                severe_unhandled_cnt=count_if(is_severe & ~all_not_null("orders")),
                workorder_cnt=total("orders"),
                false_alarm_rate=percent(F.sum("false_alarms"), F.sum("orders")),
                avg_response_lag_sec=merge_partial_means("lag"),
            )
        )
    )
