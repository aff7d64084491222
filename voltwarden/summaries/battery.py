"""Battery summaries: daily health and abnormality metrics per battery pack."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    greatest,
    max_by,
    min_by,
    when,
)

from voltwarden.facts.battery import ABNORMAL_TEMP, ABNORMAL_TEMP_SPREAD
from voltwarden.functions.aggregates import (
    TwoPhaseAggregates,
    count_matching,
    finalize_mean,
    build_partial_means,
)
from voltwarden.functions.columns import to_flag, alias_columns, all_not_null
from voltwarden.functions.units import samples_to_minutes, tenths
from voltwarden.operators.sequences import sessionize
from voltwarden.operators.skew import force_shuffle_join
from voltwarden.sources.warehouse import TableSpec
from voltwarden.summaries.driving import VEHICLE_DAY_KEYS

HEALTH_DAILY = TableSpec(
    "battery_health_daily",
    "Cell consistency, temperature, charge, health and risk flags per battery and day.",
    """vin string, vehicle_sk string, battery_pack_code string, battery_type string, stat_date date,
    avg_pack_voltage double, avg_voltage_diff double, max_voltage_diff double, voltage_abnormal_cnt bigint,
    voltage_abnormal_duration_min bigint, avg_max_temp double, max_temp_value double, avg_temp_diff double,
    max_temp_diff double, temp_abnormal_cnt bigint, over_temp_cnt bigint, avg_soc double, min_soc double,
    avg_soh double, soh_degradation_rate double, consistency_score double, is_thermal_risk int,
    is_consistency_risk int, sample_cnt bigint""",
    internal="""temp_diff_abnormal_cnt bigint, voltage_diff_sum double, voltage_diff_cnt bigint, max_temp_sum double,
    max_temp_cnt bigint, soc_sum double, soc_cnt bigint, soh_tenths_sum double, soh_tenths_cnt bigint""",
    day="stat_date",
)

ABNORMAL_DAILY = TableSpec(
    "battery_abnormal_daily",
    "How often, how long and how badly a battery was abnormal, for each day on which it was.",
    """vin string, stat_date date, voltage_abnormal_cnt bigint, temp_abnormal_cnt bigint, thermal_risk_cnt bigint,
    consistency_risk_cnt bigint, insulation_fault_cnt bigint, total_abnormal_duration_min bigint,
    max_continuous_abnormal_min bigint, max_voltage_diff_value double, max_temp_value double,
    is_alarm_triggered int""",
    day="stat_date",
)

# The consistency score starts at 100 and loses 30 points per 0.2 V and 20 points per 20 degrees of mean spread.
POINTS_PER_VOLT = 30 / 0.2
POINTS_PER_DEGREE = 20 / 20

INSULATION_FAULTS = ("0x1A05", "0x1A06")


def aggregate_health_daily(cell_samples: DataFrame) -> DataFrame:
    """Aggregate samples per battery and day, keeping sums and counts so that fleet-level means stay exact."""
    soh_sample_time = when(all_not_null("soh"), col("collect_time"))
    daily = cell_samples.groupBy(col("collect_date").alias("stat_date"), "vin").agg(
        *build_partial_means(
            voltage_diff="voltage_diff",
            max_temp="max_cell_temp",
            soc="soc",
            soh_tenths=tenths("soh"),
        ),
        *alias_columns(
            sample_cnt=count("*"),
            avg_pack_voltage=avg("pack_voltage"),
            max_voltage_diff=F.max("voltage_diff"),
            max_temp_value=F.max("max_cell_temp"),
            avg_temp_diff=avg("temp_diff"),
            max_temp_diff=F.max("temp_diff"),
            min_soc=F.min("soc"),
            voltage_abnormal_cnt=F.sum("is_voltage_abnormal"),
            temp_abnormal_cnt=F.sum("is_temp_abnormal"),
            over_temp_cnt=count_if(col("max_cell_temp") > ABNORMAL_TEMP),
            temp_diff_abnormal_cnt=count_if(col("temp_diff") > ABNORMAL_TEMP_SPREAD),
            soh_degradation_rate=(
                tenths(min_by("soh", soh_sample_time))
                - tenths(max_by("soh", soh_sample_time))
            )
            * 100,
            is_thermal_risk=F.max("is_thermal_risk"),
            is_consistency_risk=F.max("is_consistency_risk"),
        ),
        *(
            [F.max("battery_pack_code").alias("battery_pack_code")]
            if "battery_pack_code" in cell_samples.columns
            else []
        ),
    )
    consistency_penalty = (
        finalize_mean("voltage_diff") * POINTS_PER_VOLT
        + col("avg_temp_diff") * POINTS_PER_DEGREE
    )
    return daily.select(
        "*",
        *alias_columns(
            avg_voltage_diff=finalize_mean("voltage_diff"),
            avg_max_temp=finalize_mean("max_temp"),
            avg_soc=finalize_mean("soc"),
            avg_soh=finalize_mean("soh_tenths") / 10,
            voltage_abnormal_duration_min=samples_to_minutes("voltage_abnormal_cnt"),
            consistency_score=100 - consistency_penalty,
        ),
    )


def aggregate_abnormal_daily(cell_samples: DataFrame, alarms: DataFrame) -> DataFrame:
    """Aggregate runs of consecutive abnormal samples per vehicle and day, flagging days that also had a battery alarm."""
    flag_columns = {
        "voltage_abnormal_cnt": "is_voltage_abnormal",
        "temp_abnormal_cnt": "is_temp_abnormal",
        "thermal_risk_cnt": "is_thermal_risk",
        "consistency_risk_cnt": "is_consistency_risk",
    }
    aggregates = TwoPhaseAggregates(
        sums=flag_columns,
        maxes={
            "max_voltage_diff_value": "voltage_diff",
            "max_temp_value": "max_cell_temp",
        },
    )
    runs = sessionize(
        cell_samples.withColumnRenamed("collect_date", "stat_date").withColumn(
            "abnormal", greatest(*flag_columns.values()) == 1
        ),
        VEHICLE_DAY_KEYS,
        "collect_time",
        state=["abnormal"],
        continues=lambda before, sample: before["abnormal"] == sample["abnormal"],
        totals=aggregates,
    )
    daily = (
        runs.filter("first.abnormal")
        .groupBy(*VEHICLE_DAY_KEYS)
        .agg(
            *aggregates.of_pieces(),
            samples_to_minutes(F.sum("row_cnt")).alias("total_abnormal_duration_min"),
            samples_to_minutes(F.max("row_cnt")).alias("max_continuous_abnormal_min"),
        )
    )
    alarm_metrics = alarms.groupBy(col("alarm_date").alias("stat_date"), "vin").agg(
        count_matching("fault_hex_code", *INSULATION_FAULTS).alias(
            "insulation_fault_cnt"
        ),
        F.max(to_flag(col("fault_category") == "BATTERY")).alias("is_alarm_triggered"),
    )
    return daily.join(
        force_shuffle_join(alarm_metrics), VEHICLE_DAY_KEYS, "left"
    ).fillna({"insulation_fault_cnt": 0, "is_alarm_triggered": 0})
