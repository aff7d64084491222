"""Tests that sketch-based estimates stay within their stated error bounds."""

from __future__ import annotations

from collections import defaultdict
from datetime import timedelta

import pytest
from pyspark.sql.functions import col, floor, format_string, lit, timestamp_seconds

from tests.comparing import run_sql
from tests.tables import values
from voltwarden.analyses import queries, terminals
from voltwarden.cross_checks import build_reference_sql

WINDOW_DAYS = {"1d": 1, "7d": 7, "30d": 30, "td": 100_000}


@pytest.mark.parametrize("data", ["awkward_dir", "large_dir"])
def test_active_vehicle_estimates(request, spark, data):
    data_dir = request.getfixturevalue(data)
    sql = "SELECT DISTINCT collect_time::DATE AS day, vin FROM telemetry WHERE vehicle_status = 1 AND length(vin) = 17"
    active_rows = [row for row in run_sql(sql, data_dir).to_pylist() if row["day"]]
    estimates = values(queries.approx_active_vehicles(spark, data_dir))
    assert [row[:2] for row in estimates] == sorted(
        {(row["day"], window) for row in active_rows for window in WINDOW_DAYS}
    )
    for day, window, estimate in estimates:
        exact_count = len(
            {
                row["vin"]
                for row in active_rows
                if day - timedelta(WINDOW_DAYS[window]) < row["day"] <= day
            }
        )
        assert abs(estimate - exact_count) <= max(2, 0.05 * exact_count)


def test_active_vehicle_estimates_for_a_large_fleet(spark):
    telemetry = spark.range(800_000).select(
        format_string("V%016d", col("id") % 500_000).alias("vin"),
        timestamp_seconds(floor(col("id") / 100_000) * 86_400).alias("collect_time"),
        lit(1).alias("vehicle_status"),
    )
    last_day_estimates = values(terminals.estimate_active_vehicles(telemetry))[-4:]
    exact_counts = {"1d": 100_000, "7d": 500_000, "30d": 500_000, "td": 500_000}
    assert {
        window: estimate for _, window, estimate in last_day_estimates
    } == pytest.approx(exact_counts, rel=0.03)


@pytest.mark.parametrize("data", ["awkward_dir", "large_dir"])
def test_percentile_estimates(request, spark, data):
    data_dir = request.getfixturevalue(data)
    groups = defaultdict(list)
    metrics_sql = "max_voltage_value - min_voltage_value AS VOLTAGE_SPREAD_MV, max_temp_value - 40 AS MAX_TEMP_C"
    for row in run_sql(
        f"SELECT collect_date, {metrics_sql} FROM ({build_reference_sql('telemetry_samples')})",
        data_dir,
    ).to_pylist():
        day = row.pop("collect_date")
        for metric, value in row.items():
            if value is not None:
                groups[day, metric].append(value)

    estimates = values(queries.approx_battery_percentiles(spark, data_dir))
    assert [row[:5] for row in estimates] == [
        (*key, len(v), min(v), max(v)) for key, v in sorted(groups.items())
    ]
    for day, metric, count, _, _, *percentiles in estimates:
        readings = groups[day, metric]
        for quantile, estimate in zip((0.5, 0.95, 0.99), percentiles):
            assert estimate in readings
            assert (
                sum(value <= estimate for value in readings) / count >= quantile - 0.005
            )
            assert (
                sum(value < estimate for value in readings) / count <= quantile + 0.005
            )
