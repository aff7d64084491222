"""Data source health: terminal uptime, active vehicle counts and telemetry data quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    bit_or,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    length,
    lit,
    timestamp_micros,
    unix_date,
    unix_micros,
    when,
)

from voltwarden.facts.driving import STATUS_POWERED_ON
from voltwarden.facts.samples import VIN_LENGTH, filter_valid_vin_length
from voltwarden.functions.aggregates import (
    count_matching,
    percent,
    positive_or_null,
    total,
)
from voltwarden.functions.columns import (
    unpivot_columns,
    is_non_empty,
    alias_columns,
    fill_unknown,
    all_not_null,
)
from voltwarden.functions.geo import is_invalid_gps_fix
from voltwarden.functions.times import DAY, MICROS, MINUTE, micros_between, utc_day
from voltwarden.functions.units import degrees
from voltwarden.operators.combine import union_by_name
from voltwarden.operators.intervals import compute_occupancy, split_by_day
from voltwarden.operators.sequences import forward_fill, find_longest_streak
from voltwarden.operators.versions import latest
from voltwarden.session import materialize

EVENT_TYPES = ("LOGIN", "LOGOUT", "ERROR")
LOGIN_STREAK_GAP_DAYS = 2

# Sketches of 2 ** 14 registers have a standard error of 0.8 percent.
HLL_LG_CONFIG_K = 14
TRAILING_WINDOWS = {"1d": 1, "7d": 7, "30d": 30}


def _deduplicate_events(events: DataFrame, *columns: str) -> DataFrame:
    """Keep the latest record of each valid event, materialized to avoid re-parsing the log lines on every use."""
    valid_events = events.filter(
        all_not_null("vin", "event_time") & col("event_type").isin(*EVENT_TYPES)
    )
    key = ["event_time", "vin", "event_type"]
    return materialize(latest(valid_events, key, ["log_id"]).select(*key, *columns))


def compute_daily_uptime(events: DataFrame) -> DataFrame:
    """Compute each terminal's daily uptime and its login, logout and error counts.

    Login events can be lost, so connections are derived from the duration on each logout. Overlaps are counted once.
    """
    events = _deduplicate_events(events, "duration_sec")
    connected_at = timestamp_micros(
        unix_micros("event_time") - col("duration_sec").cast("bigint") * MICROS
    )
    connections = events.filter(col("event_type") == "LOGOUT").withColumn(
        "connected_at", connected_at
    )
    online_intervals = compute_occupancy(
        connections, "vin", "connected_at", "event_time"
    ).filter("level > 0")
    dated_events = events.withColumn("stat_date", utc_day("event_time"))
    online_seconds = total(micros_between("since", "until")) / MICROS
    return (
        union_by_name(
            split_by_day(online_intervals, "since", "until", "stat_date"), dated_events
        )
        .groupBy("vin", "stat_date")
        .agg(
            *alias_columns(
                online_sec=online_seconds, online_rate=percent(online_seconds, lit(DAY))
            ),
            *(
                count_matching("event_type", name).alias(f"{name.lower()}_cnt")
                for name in EVENT_TYPES
            ),
        )
    )


def compute_firmware_stability(events: DataFrame) -> DataFrame:
    """Aggregate errors and connection duration by firmware version, forward-filled from login events."""
    event_type = col("event_type")
    with_login_version = events.withColumn(
        "soft_ver", when(event_type == "LOGIN", col("soft_ver"))
    )
    versioned_events = forward_fill(
        _deduplicate_events(with_login_version, "duration_sec", "soft_ver"),
        ["vin"],
        "event_time",
        "soft_ver",
    )
    login_count = count_matching("event_type", "LOGIN")
    error_count = count_matching("event_type", "ERROR")
    return versioned_events.groupBy(fill_unknown("soft_ver").alias("soft_ver")).agg(
        *alias_columns(
            vehicle_cnt=count_distinct("vin"),
            login_cnt=login_count,
            logout_cnt=count_matching("event_type", "LOGOUT"),
            error_cnt=error_count,
            errors_per_100_logins=percent(error_count, login_count),
            avg_connection_min=avg(
                when(event_type == "LOGOUT", positive_or_null("duration_sec"))
            )
            / MINUTE,
        )
    )


def find_longest_login_streaks(events: DataFrame) -> DataFrame:
    """Find each terminal's longest streak of login days. A single missed day does not end a streak."""
    logins = events.filter(
        all_not_null("vin", "event_time") & (col("event_type") == "LOGIN")
    )
    login_days = logins.select("vin", utc_day("event_time").alias("day")).distinct()
    return find_longest_streak(
        login_days, "vin", "day", LOGIN_STREAK_GAP_DAYS, login_days=count("*")
    )


def estimate_active_vehicles(telemetry: DataFrame) -> DataFrame:
    """Estimate distinct powered-on vehicles for each day over trailing 1-, 7- and 30-day windows, and to date.

    Telemetry is aggregated to one HyperLogLog sketch per day in a single pass. Each window unions the daily sketches.
    """
    sketches = (
        filter_valid_vin_length(telemetry)
        .filter(
            all_not_null("collect_time") & (col("vehicle_status") == STATUS_POWERED_ON)
        )
        .groupBy(utc_day("collect_time").alias("stat_date"))
        .agg(hll_sketch_agg("vin", HLL_LG_CONFIG_K).alias("sketch"))
    )
    date_window = Window.orderBy(unix_date("stat_date"))
    window_starts = {
        **{name: 1 - days for name, days in TRAILING_WINDOWS.items()},
        "td": Window.unboundedPreceding,
    }
    estimates = {
        name: hll_sketch_estimate(
            hll_union_agg("sketch").over(
                date_window.rangeBetween(start, Window.currentRow)
            )
        )
        for name, start in window_starts.items()
    }
    return sketches.withColumns(estimates).select(
        "stat_date",
        unpivot_columns(
            "window_name", "vehicle_estimate", **{name: name for name in estimates}
        ),
    )


def audit_telemetry_quality(
    telemetry: DataFrame, vehicle_master: DataFrame
) -> DataFrame:
    """Count duplicates, invalid keys and readings, unknown VINs, late and future rows, and missing hours per arrival day."""
    key_checks = {
        "missing_key_cnt": ~all_not_null("vin", "collect_time"),
        "bad_vin_cnt": length("vin") != VIN_LENGTH,
    }
    value_checks = {
        "late_cnt": utc_day("collect_time") < col("dt"),
        "future_cnt": col("collect_time") > col("receive_time"),
        "invalid_gps_cnt": is_invalid_gps_fix(
            degrees("lat"), degrees("lon"), col("gps_status")
        ),
        "critical_null_cnt": ~all_not_null("total_voltage", "soc"),
        "no_cells_cnt": ~is_non_empty("cell_volt_list"),
    }
    checks = key_checks | value_checks
    hour_bit = when(
        col("hr").rlike(r"\A([01]\d|2[0-3])\z"), expr("shiftleft(1, int(hr))")
    ).otherwise(0)
    messages = telemetry.groupBy(
        "msg_id", "dt", "vin", *alias_columns(hour_bit=hour_bit, **checks)
    ).count()
    vehicle_stats = messages.groupBy("dt", "vin").agg(
        *alias_columns(
            row_cnt=F.sum("count"), message_cnt=count("*"), hours=bit_or("hour_bit")
        ),
        *(count_if(name).alias(name) for name in checks),
    )
    registered_vins = vehicle_master.select(
        "vin", lit(True).alias("registered")
    ).distinct()
    is_unknown_vin = all_not_null("vin") & ~all_not_null("registered")
    return (
        vehicle_stats.join(registered_vins, "vin", "left")
        .groupBy("dt")
        .agg(
            *alias_columns(
                row_cnt=F.sum("row_cnt"),
                repeated_cnt=F.sum("row_cnt") - F.sum("message_cnt"),
            ),
            *(F.sum(name).alias(name) for name in key_checks),
            total(when(is_unknown_vin, col("message_cnt"))).alias("unknown_vin_cnt"),
            *(F.sum(name).alias(name) for name in value_checks),
            (24 - bit_count(bit_or("hours"))).cast("bigint").alias("missing_hour_cnt"),
        )
    )
