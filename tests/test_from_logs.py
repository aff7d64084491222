"""End-to-end tests that incremental nightly loads from log partitions match a full build from all logs."""

from __future__ import annotations

from pathlib import Path

import pyarrow as pa

from tests.awkward_fleet import ARRIVAL_DAYS, generate_edge_case_tables
from tests.comparing import assert_same_rows, run_sql
from tests.tables import (
    VIN,
    make_timestamp,
    day,
    create_df,
    make_log_row,
    values,
    write_tables,
)
from voltwarden import cli
from voltwarden.cross_checks import build_reference_sql
from voltwarden.facts.charging import MONITOR
from voltwarden.plans import from_logs
from voltwarden.sources.conversion import CONVERSIONS, convert_logs, with_charger
from voltwarden.sources.inputs import SCHEMAS, RawInputs
from voltwarden.sources.landing import write_log_partitions
from voltwarden.sources.warehouse import Warehouse

REPORT_WITH_ROW_COUNTS = f"""
SELECT report.*, coalesce(vehicles.n, 0) AS vehicle_day_cnt, coalesce(alarms, 0)::BIGINT AS vehicle_battery_alarm_cnt,
    coalesce(samples.n, 0) AS charge_sample_cnt
FROM ({build_reference_sql("daily_report_figures")}) report
LEFT JOIN (
    SELECT stat_date, count(*) AS n, sum(battery_alarm_cnt) AS alarms FROM ({build_reference_sql("vehicle_safety_daily")})
    GROUP BY 1
) vehicles USING (stat_date)
LEFT JOIN (
    SELECT collect_date AS stat_date, count(*) AS n FROM ({build_reference_sql("fact_charge_monitor")}) GROUP BY 1
) samples USING (stat_date)
"""


def build_reference_report(spark, data_dir: str, output_dir: Path) -> pa.Table:
    """Convert all logs into ``output_dir`` in one batch and compute the expected report with reference SQL."""
    raw = RawInputs(spark, data_dir)
    convert_logs(raw["log_lines"], raw["charge_events"], str(output_dir / "converted"))
    converted = RawInputs(spark, str(output_dir / "converted"))
    tables = {
        name: (converted if name in CONVERSIONS else raw)[name].toArrow().to_pylist()
        for name in SCHEMAS
    }
    return run_sql(REPORT_WITH_ROW_COUNTS, write_tables(output_dir, **tables))


def assert_same_metrics(report, expected: pa.Table) -> None:
    """Compare all columns except the safety score and risk columns, which are derived from the others."""
    metrics = report.drop("overall_safety_score", "risk_level", "key_risk_items")
    assert_same_rows(metrics, expected.select(metrics.columns))


def test_nightly_loads_with_late_pile_events_match_full_build(
    spark, raw_inputs, tmp_path, monkeypatch
):
    raw = raw_inputs(**generate_edge_case_tables(seed=2) | {"change_log": []})
    root = tmp_path / "warehouse"
    write_log_partitions(raw["log_lines"], f"{root}/logs")
    monkeypatch.setattr(cli, "build_session", lambda: spark)

    def run_cli(command, database, first_day, last_day, *extra_args):
        date_args = ["--date", str(day(first_day)), "--through", str(day(last_day))]
        cli.main(
            [
                command,
                "--warehouse",
                str(root),
                "--database",
                database,
                *date_args,
                *extra_args,
            ]
        )

    # Use a different database name for each run to simulate a new process without a metastore.
    run_cli(
        "store-snapshots",
        "logs_stored",
        ARRIVAL_DAYS[0],
        ARRIVAL_DAYS[-1],
        "--inputs",
        raw.folder,
    )
    run_cli("nightly-from-logs", "logs_backfilled", ARRIVAL_DAYS[0], 2)
    run_cli("nightly-from-logs", "logs_caught_up", 3, ARRIVAL_DAYS[-1])

    warehouse = Warehouse(spark, str(root), "logs_caught_up")
    expected = build_reference_report(spark, raw.folder, tmp_path)
    assert_same_metrics(from_logs.report_with_row_counts(warehouse), expected)
    assert_same_rows(
        warehouse[MONITOR].published(),
        run_sql(build_reference_sql(MONITOR.name), str(tmp_path)),
    )
    assert sum(expected["charge_sample_cnt"].to_pylist()) > 10 and any(
        expected["charging_over_temp_cnt"].to_pylist()
    )


def test_charger_id_comes_from_latest_plug_event(spark, raw_inputs):
    event_specs = [
        (1, "PLUG_IN", "P1"),
        (2, "OVER_TEMP", "P9"),
        (3, "PLUG_IN", "P2"),
        (4, "PULL_OUT", "P2"),
    ]
    event_specs += [(5, "PULL_OUT", "P3"), (5, "PLUG_IN", "P3"), (6, "PLUG_IN", "P4")]
    events = [
        make_log_row(
            1,
            vin=VIN,
            event_time=make_timestamp(1, hour),
            event_type=event_type,
            pile_id=pile_id,
        )
        for hour, event_type, pile_id in event_specs
    ]
    samples = [(VIN, make_timestamp(1, hour)) for hour in (0, 1, 2, 3, 4, 5, 600)] + [
        (VIN, None),
        (None, make_timestamp(1, 1)),
    ]
    enriched_df = with_charger(
        create_df(spark, "vin string, collect_time timestamp", samples),
        raw_inputs(charge_events=events)["charge_events"],
    )
    expected_chargers = [None, "P1", "P1", "P2", None, None, "P4", None, None]
    rows = values(enriched_df, "vin", "collect_time", "charger_id")
    assert {row[:2]: row[2] for row in rows} == dict(zip(samples, expected_chargers))
