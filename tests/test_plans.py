"""Tests for the physical plan properties that determine whether a job scales on a large cluster."""

from __future__ import annotations

import re

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame

from tests.tables import make_timestamp, day
from voltwarden.analyses import queries as analyses
from voltwarden.days import DayRange
from voltwarden.facts import alarms, battery, charging, driving
from voltwarden.operators import skew
from voltwarden.plans import refreshes, views
from voltwarden.plans.views import SharedViews, Views
from voltwarden.session import stash
from voltwarden.sources.inputs import RawInputs


@pytest.fixture(scope="module")
def raw(spark, awkward_dir):
    """Yield raw inputs with broadcast joins and checkpointing disabled and plan strings untruncated."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.maxMetadataStringLength", "10000")
    session.conf.set("spark.sql.debug.maxToStringFields", "1000")
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(type(session.range(0)), "checkpoint", lambda df: df)
        patch.setattr(skew, "fits_broadcast", lambda df: False)
        yield RawInputs(session, awkward_dir)


def _get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _assert_scalable_plan(df: DataFrame) -> None:
    plan = _get_physical_plan(df)
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoop|BroadcastExchange|Python|InPandas", plan
    )
    # A window ordered by timestamp must be partitioned by time bucket, or one task gets all of a key's rows.
    for partition_spec, order_spec in re.findall(
        r"Window \[.*\], \[(.*)\], \[(.*)\]$", plan, re.MULTILINE
    ):
        if re.search("collect_time|alarm_time|start_time|since", order_spec):
            assert re.search(
                "_slot|_lane|report_id", partition_spec
            ), f"a whole key in one task: {partition_spec}"


@pytest.mark.parametrize("name", refreshes.SUMMARIES)
def test_summaries_avoid_forced_broadcasts_cartesian_products_and_python_udfs(
    raw, name
):
    _assert_scalable_plan(refreshes.SUMMARIES[name].rows(Views(raw)))


def test_partial_deduplication_and_array_pruning_precede_shuffle(raw):
    plan = _get_physical_plan(Views(raw).health_days)
    post_shuffle, pre_shuffle = plan.split("Exchange hashpartitioning(collect_time")
    assert "Partial" in pre_shuffle.splitlines()[1]
    assert "cell_volt_list" not in post_shuffle and not re.search(
        r"Project \[.*, cell_volt_list#\d+,", pre_shuffle
    )


def test_scans_push_down_date_filter_and_prune_columns(raw):
    plan = _get_physical_plan(
        Views(raw.arrived(DayRange.of(day(1)))).running_days.select(
            "vin", "total_mileage"
        )
    )
    assert "GreaterThanOrEqual(dt,2024-03-01)" in plan
    read_schema = re.search(r"ReadSchema: struct<(.*)>", plan)[1]
    assert re.findall(r"(\w+):", read_schema) == [
        "msg_id",
        "vin",
        "collect_time",
        "receive_time",
        "speed",
        "odometer",
        "dt",
    ]


def test_log_line_fields_are_parsed_once(raw):
    assert (
        _get_physical_plan(analyses.login_longest_streak(raw.spark, raw.folder)).count(
            "from_json(StructField(common"
        )
        == 1
    )


@pytest.mark.parametrize(
    ("build", "readings"),
    [
        (
            lambda shared_views: refreshes.build_daily_safety_report(
                shared_views, make_timestamp(1)
            ),
            refreshes.REPORT_TELEMETRY_COLUMNS,
        ),
        (refreshes.VEHICLE_TRAILING.rows, refreshes.TRAILING_TELEMETRY_COLUMNS),
        (refreshes.VEHICLE_SAFETY.rows, refreshes.SAFETY_TELEMETRY_COLUMNS),
    ],
)
def test_reports_prune_telemetry_columns_and_deduplicate_once(
    raw, monkeypatch, build, readings
):
    shared_plans = []
    monkeypatch.setattr(
        views,
        "stash",
        lambda df: shared_plans.append(_get_physical_plan(df)) or stash(df),
    )
    report_df = build(SharedViews(raw, readings))
    _assert_scalable_plan(report_df)
    plans = "".join([*shared_plans, _get_physical_plan(report_df)])
    assert len(re.findall(r"FileScan parquet \[msg_id.*telemetry\.parquet", plans)) == 1
    assert plans.count("Exchange hashpartitioning(collect_time") == 1
    assert "motors#" not in plans and "raise_error" not in plans


def test_unshared_telemetry_column_raises_instead_of_returning_null(raw):
    running_df = SharedViews(raw, refreshes.TRAILING_TELEMETRY_COLUMNS).running
    with pytest.raises(PySparkException, match="soc is not among the shared readings"):
        running_df.select("soc").collect()


@pytest.mark.parametrize(
    "derive",
    [
        driving.running_samples,
        battery.cell_samples,
        battery.extreme_samples,
        alarms.alarm_rows,
        charging.charging_samples,
    ],
)
def test_facts_are_derived_from_shared_telemetry_without_shuffle(raw, derive):
    assert "Exchange" not in _get_physical_plan(
        derive(SharedViews(raw, refreshes.REPORT_TELEMETRY_COLUMNS).telemetry)
    )
