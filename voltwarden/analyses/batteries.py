"""Battery analyses: weak cells, voltage spread trends, alarm episodes and state of health (SOH) distribution."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    array_size,
    avg,
    col,
    concat,
    count,
    count_if,
    desc,
    exists,
    floor,
    inline,
    isnull,
    lag,
    lit,
    max_by,
    percentile_approx,
    struct,
    transform,
    trunc,
    when,
)

from voltwarden.dimensions.vehicles import with_vehicle
from voltwarden.facts.battery import (
    ABNORMAL_TEMP,
    reported_max_temp,
    reported_spread_millivolts,
)
from voltwarden.facts.samples import build_samples
from voltwarden.functions.aggregates import (
    TwoPhaseAggregates,
    build_partial_means,
    percent,
    merge_partial_means,
    ratio,
)
from voltwarden.functions.columns import (
    unpivot_columns,
    alias_columns,
    fill_unknown,
    all_not_null,
)
from voltwarden.functions.times import seconds_between
from voltwarden.functions.units import REPORT_PERIOD_SECONDS, tenths
from voltwarden.operators.sequences import (
    sessionize,
    find_longest_streak,
    within_seconds,
)
from voltwarden.operators.statistics import lag_months

WEAK_CELL_DROP_MILLIVOLTS = 100
EPISODE_GAP_SECONDS = 2 * REPORT_PERIOD_SECONDS
HEALTH_BAND_WIDTH = 5

# Approximate percentiles have a relative rank error of at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2000


def find_weak_cells(
    telemetry: DataFrame, max_drop_mv: int = WEAK_CELL_DROP_MILLIVOLTS
) -> DataFrame:
    """Return cells that ever read more than ``max_drop_mv`` millivolts below the pack maximum, with their frequency.

    To avoid exploding healthy cells into rows, each sample emits only its weak and null readings, plus a sentinel at
    its last cell. A cell's reading count is derived from the number of arrays long enough to include it.
    """
    voltages = col("cell_volt_list")
    max_voltage = col("_highest")
    drops = transform(
        voltages,
        lambda voltage, index: struct(
            *alias_columns(cell_no=index + 1, drop=max_voltage - voltage)
        ),
    )
    anomalies = F.filter(
        drops, lambda cell: cell["drop"].isNull() | (cell["drop"] > max_drop_mv)
    )
    end_sentinel = array(
        struct(*alias_columns(cell_no=array_size(voltages), drop=lit(0).cast("bigint")))
    )
    has_anomalies = (max_voltage - array_min(voltages) > max_drop_mv) | exists(
        voltages, isnull
    )
    findings = build_samples(
        telemetry.withColumn("_highest", array_max(voltages).cast("bigint")),
        findings=when(has_anomalies, concat(anomalies, end_sentinel)).when(
            array_size(voltages) > 0, end_sentinel
        ),
    ).select("vin", "collect_time", inline("findings"))

    drop_mv = col("drop")
    weak_time = when(drop_mv > max_drop_mv, col("collect_time"))
    cell_stats = findings.groupBy("vin", "cell_no").agg(
        *alias_columns(
            lists_ending=count_if(drop_mv == 0),
            missing_cnt=count_if(drop_mv.isNull()),
            weak_cnt=count(weak_time),
            max_drop_mv=F.max(drop_mv),
            first_weak_time=F.min(weak_time),
            last_weak_time=F.max(weak_time),
        )
    )
    samples_with_cell = F.sum("lists_ending").over(
        Window.partitionBy("vin").orderBy(desc("cell_no"))
    )
    return (
        cell_stats.withColumn("reading_cnt", samples_with_cell - col("missing_cnt"))
        .filter("weak_cnt > 0")
        .select(
            "vin",
            "cell_no",
            "reading_cnt",
            "weak_cnt",
            percent("weak_cnt", "reading_cnt").alias("weak_share"),
            "max_drop_mv",
            "first_weak_time",
            "last_weak_time",
        )
    )


def find_longest_spread_increase(telemetry: DataFrame) -> DataFrame:
    """Return each vehicle's longest streak of increasing end-of-day cell voltage spread, a sign of a failing cell."""
    daily_spreads = (
        build_samples(telemetry, spread=reported_spread_millivolts())
        .filter(all_not_null("spread"))
        .groupBy("vin", "collect_date")
        .agg(max_by("spread", "collect_time").alias("close"))
    )
    previous_spread = lag("close").over(
        Window.partitionBy("vin").orderBy("collect_date")
    )
    increases = daily_spreads.withColumn("rose", col("close") > previous_spread).filter(
        "rose"
    )
    longest_streaks = find_longest_streak(
        increases,
        "vin",
        "collect_date",
        max_gap=1,
        end_spread_mv=max_by("close", "collect_date"),
    )
    return longest_streaks.withColumnRenamed("streak_days", "rise_days")


def sessionize_alarms(
    alarms: DataFrame, max_gap_seconds: int = EPISODE_GAP_SECONDS
) -> DataFrame:
    """Group repeated battery alarms into episodes, with their duration and worst readings."""
    aggregates = TwoPhaseAggregates(
        maxes={"fault_level": "fault_level", "max_temp": "max_temp"},
        mins={"soc": "soc"},
    )
    alarms_by_timestamp = (
        alarms.filter(col("fault_category") == "BATTERY")
        .groupBy("alarm_time", "vin", "fault_hex_code")
        .agg(*aggregates.of_rows())
    )
    episodes = sessionize(
        alarms_by_timestamp,
        ["vin", "fault_hex_code"],
        "alarm_time",
        continues=within_seconds("alarm_time", max_gap_seconds),
        totals=aggregates,
    )
    start_col = "first.alarm_time"
    end_col = "last.alarm_time"
    return episodes.select(
        "vin",
        "fault_hex_code",
        *alias_columns(
            start_time=start_col,
            end_time=end_col,
            duration_sec=seconds_between(start_col, end_col),
            alarm_cnt="row_cnt",
        ),
        *alias_columns(max_level="fault_level", max_temp="max_temp", min_soc="soc"),
    )


def compute_monthly_soh(cells: DataFrame) -> DataFrame:
    """Compute each battery's monthly average SOH with month-over-month and year-over-year change rates."""
    monthly_soh = (
        cells.filter(all_not_null("soh"))
        .groupBy("vin", trunc("collect_date", "month").alias("month_start"))
        .agg(*alias_columns(sample_cnt=count("*"), avg_soh=avg(tenths("soh")) / 10))
    )

    def compute_change_rate(baseline_col: str) -> Column:
        return ratio(col("avg_soh") - col(baseline_col), baseline_col)

    return monthly_soh.withColumns(
        {
            "prev_month_soh": lag_months("avg_soh", "vin", "month_start", 1),
            "prev_year_soh": lag_months("avg_soh", "vin", "month_start", 12),
        }
    ).withColumns(
        {
            "mom_rate": compute_change_rate("prev_month_soh"),
            "yoy_rate": compute_change_rate("prev_year_soh"),
        }
    )


def compute_soh_distribution(cells: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Count vehicles by battery type and latest SOH band, with battery temperature statistics for each group."""
    measured_at = when(all_not_null("soh"), col("collect_time"))
    battery_stats = cells.groupBy("vin").agg(
        *build_partial_means(max_temp="max_cell_temp"),
        *alias_columns(
            soh=max_by("soh", measured_at),
            measured_on=max_by("collect_date", measured_at),
            over_temp_cnt=count_if(col("max_cell_temp") > ABNORMAL_TEMP),
        ),
    )
    soh_band = (floor(col("soh") / HEALTH_BAND_WIDTH) * HEALTH_BAND_WIDTH).cast("int")
    band_stats = (
        with_vehicle(battery_stats.filter(all_not_null("soh")), vehicles, "measured_on")
        .groupBy(
            *alias_columns(battery_type=fill_unknown("battery_type"), soh_band=soh_band)
        )
        .agg(
            *alias_columns(
                vehicle_cnt=count("*"),
                avg_soh=avg("soh"),
                sample_cnt=F.sum("max_temp_cnt"),
                avg_max_temp=merge_partial_means("max_temp"),
                over_temp_share=percent(F.sum("over_temp_cnt"), F.sum("max_temp_cnt")),
            )
        )
    )
    vehicles_per_type = F.sum("vehicle_cnt").over(Window.partitionBy("battery_type"))
    return band_stats.select(
        "battery_type",
        "soh_band",
        "vehicle_cnt",
        percent("vehicle_cnt", vehicles_per_type).alias("vehicle_share"),
        "avg_soh",
        "sample_cnt",
        "avg_max_temp",
        "over_temp_share",
    )


def compute_daily_percentiles(telemetry: DataFrame) -> DataFrame:
    """Compute the fleet's approximate daily p50, p95 and p99 of voltage spread and peak temperature."""
    readings = build_samples(
        telemetry,
        spread=reported_spread_millivolts(),
        temp=reported_max_temp().cast("bigint"),
    )
    percentiles = percentile_approx("value", [0.5, 0.95, 0.99], PERCENTILE_ACCURACY)
    return (
        readings.select(
            "collect_date",
            unpivot_columns(
                "metric", "value", VOLTAGE_SPREAD_MV="spread", MAX_TEMP_C="temp"
            ),
        )
        .filter(all_not_null("value"))
        .groupBy(col("collect_date").alias("stat_date"), "metric")
        .agg(
            *alias_columns(
                sample_cnt=count("*"),
                min_value=F.min("value"),
                max_value=F.max("value"),
            ),
            *alias_columns(p50=percentiles[0], p95=percentiles[1], p99=percentiles[2]),
        )
    )
