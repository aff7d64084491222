"""Tests for data ingestion and export: log partitions, CDC envelopes, snapshots and relational databases."""

from __future__ import annotations

import gzip
import json

import pytest

from tests.tables import (
    VIN,
    make_timestamp,
    change,
    day,
    create_df,
    make_log_line,
    make_log_row,
    values,
)
from voltwarden.days import DayRange
from voltwarden.plans.views import Views
from voltwarden.sources import changes, conversion, landing, logs, snapshots
from voltwarden.sources.envelopes import ChangeLogs
from voltwarden.sources.inputs import RawInputs
from voltwarden.sources.warehouse import Warehouse

TELEMETRY_LOG_RECORD = {
    "common": {
        "vin": VIN,
        "msg_id": "M1",
        "collect_time": int(make_timestamp(1).timestamp() * 1000),
    },
    "vehicle": {
        "speed": "n/a",
        "odometer": 1234.5,
        "total_current": -100.1,
        "soc": "55",
    },
    "motors": [{"seq": 1, "rpm": 900.0, "torque": 12.3, "temp": 45.0}],
    "cells": [
        {"sys_seq": None, "vol_list": [3.9]},
        {"sys_seq": 2, "vol_list": [3.7, "n/a", 3.501]},
        {"sys_seq": 1, "vol_list": None},
        {"sys_seq": 1, "vol_list": [3.6]},
    ],
    "added_last_week": {"a": 1},
}


def test_type_mismatch_nulls_only_the_affected_value(raw_inputs):
    flat_df = logs.parse_flat_telemetry(
        raw_inputs(log_lines=[make_log_line("vehicle_track", TELEMETRY_LOG_RECORD)])[
            "log_lines"
        ]
    )
    actual = values(flat_df, "speed", "soc", "odometer", "cell_voltages", "cell_temps")
    assert actual == [(None, None, 1234.5, [3.6, 3.7, None, 3.501, 3.9], [])]


def test_log_conversion_round_trips_values(spark, raw_inputs, tmp_path):
    epoch_ms = TELEMETRY_LOG_RECORD["common"]["collect_time"]
    risk_event = {
        "vin": VIN,
        "event_time": epoch_ms,
        "metrics": {"duration_ms": 2600},
        "location": {"lat": 30.123456},
    }
    settlement = {
        "session_id": "C1",
        "start_time": epoch_ms,
        "end_time": epoch_ms + 1_800_000,
        "energy_charged": 25.01,
        "stop_reason": 3,
    }
    lines = [
        make_log_line("vehicle_track", TELEMETRY_LOG_RECORD),
        make_log_line("safety_risk", risk_event),
        make_log_line("charging_session", settlement),
    ]
    for _ in range(2):
        raw = raw_inputs(log_lines=lines)
        conversion.convert_logs(raw["log_lines"], raw["charge_events"], str(tmp_path))

    fleet_views = Views(RawInputs(spark, str(tmp_path)))
    assert values(
        fleet_views.raw["telemetry"], "min_voltage_system_no", "min_voltage_cell_no"
    ) == [(2, 3)]
    assert values(
        fleet_views.running,
        "odometer",
        "total_current",
        "main_motor_torque",
        "main_motor_temp",
    ) == [(1234.5, -100.1, 12.3, 45)]
    assert values(fleet_views.cells, "cell_voltages") == [[3.6, 3.7, None, 3.501, 3.9]]
    assert values(fleet_views.behavior, "duration_sec", "lat") == [(3, 30.123456)]
    assert values(
        fleet_views.sessions, "charged_energy", "charge_duration_min", "session_status"
    ) == [(25.01, 30, "ABNORMAL")]


def test_date_partitioned_inputs_list_only_requested_partitions(
    spark, raw_inputs, tmp_path
):
    lines = [
        make_log_line("vehicle_track", TELEMETRY_LOG_RECORD, make_timestamp(day_number))
        for day_number in (1, 2, 3)
    ]
    log_inputs = raw_inputs(log_lines=lines)
    conversion.convert_logs(
        log_inputs["log_lines"], log_inputs["charge_events"], str(tmp_path)
    )
    raw = RawInputs(spark, str(tmp_path))
    single_day_df = raw.arrived(DayRange.of(day(2)))["telemetry"]
    assert (
        values(single_day_df, "dt") == [day(2)] and len(single_day_df.inputFiles()) == 1
    )
    assert raw.arrived(DayRange.of(day(9)))["telemetry"].isEmpty()


def test_load_registers_daily_log_partitions_and_warns_on_missing_ones(
    spark, raw_inputs, tmp_path, caplog
):
    # The malformed lines are synthetic test data.
    payloads = [TELEMETRY_LOG_RECORD, '{"common":\n{}}', None, '{"cut', "[1]"]
    lines = [
        *(
            make_log_line("vehicle_track", payload, make_timestamp(1, 3))
            for payload in payloads
        ),
        make_log_line("sys_event", {}, make_timestamp(2)),
    ]
    landing.write_log_partitions(
        raw_inputs(log_lines=lines)["log_lines"], str(tmp_path)
    )
    (log_file,) = tmp_path.glob("topic=vehicle_track/dt=2024-03-01/hr=03/*.gz")
    assert len(gzip.decompress(log_file.read_bytes()).splitlines()) == len(payloads)

    tables = landing.RawLogTables(Warehouse.scratch(spark), str(tmp_path)).create()
    for _ in range(2):
        tables.create().load(day(1))
    assert "vehicle_track lacks 23 of 24 folders" in caplog.text
    audit_df = tables.audit(DayRange(day(1), day(2)))
    assert audit_df.count() == 2 * (24 + 4)
    assert values(audit_df.filter("status = 'LOADED'")) == [
        ("vehicle_track", day(1), "03", "LOADED", 5, 2)
    ]
    assert values(tables.read("vehicle_track").filter("is_record"), "common.vin") == [
        None,
        VIN,
    ]


def test_load_raises_when_log_tables_do_not_exist(spark, raw_inputs, tmp_path):
    landing.write_log_partitions(
        raw_inputs(log_lines=[make_log_line("sys_event", {})])["log_lines"],
        str(tmp_path),
    )
    with pytest.raises(Exception, match="TABLE_OR_VIEW_NOT_FOUND"):
        landing.RawLogTables(Warehouse.scratch(spark), str(tmp_path)).load(day(1))


def test_union_of_accepted_and_quarantined_lines_equals_input(
    spark, awkward_dir, tmp_path
):
    lines_df = RawInputs(spark, awkward_dir)["log_lines"]
    landing.validate_and_route_lines(lines_df, str(tmp_path))
    accepted_df = spark.read.parquet(f"{tmp_path}/verdict=accepted")
    combined_df = accepted_df.select("log_id", "line").union(
        landing.read_quarantined_lines(spark, str(tmp_path)).select("log_id", "line")
    )
    assert values(combined_df) == values(lines_df, "log_id", "line")
    assert all(
        isinstance(json.loads(line), dict) for line in values(accepted_df, "line")
    )


def test_parse_cdc_messages_keeps_payload_as_json_string(spark):
    envelope = {
        "database": "desk",
        "table": "alarm_handling",
        "type": "update",
        "ts": 5,
        "data": {"id": "W1"},
        "old": {"a": None},
    }
    rows = [
        (7, make_timestamp(1, 23), json.dumps(envelope).encode()),
        (8, make_timestamp(1), b"heartbeat"),
    ]
    cdc_df = changes.parse_cdc_messages(
        create_df(spark, "offset bigint, timestamp timestamp, value binary", rows)
    )
    assert values(cdc_df) == [
        (7, "desk", "alarm_handling", "update", 5, '{"id":"W1"}', '{"a":null}', day(1))
    ]


def test_state_as_of_excludes_deleted_record_until_next_update(raw_inputs):
    operations = [(1, "insert"), (2, "delete"), (3, "update")]
    cdc_df = raw_inputs(
        change_log=[
            change(
                "accident_report", make_timestamp(n), 9 - n, change_type, report_id="A1"
            )
            for n, change_type in operations
        ]
    )["change_log"]
    states_df = changes.get_state_as_of(
        cdc_df,
        [make_timestamp(0), make_timestamp(1), make_timestamp(2), make_timestamp(3)],
    )
    assert values(states_df, "as_of", "change_type") == [
        (make_timestamp(1), "insert"),
        (make_timestamp(3), "update"),
    ]


def test_schema_drift_uses_json_type_of_last_value_for_duplicate_keys(raw_inputs):
    long_text = json.dumps('a "quoted": \\ ' * 5000)
    payloads = [
        '{"n": 1, "n": "1", "o": {"k": 1, "k": 2}, "": true}',
        f'{{"n": 1e400, "o" : {long_text}}}',
        "{}",
        "{}",
    ]
    cdc_df = raw_inputs(
        change_log=[
            make_log_row(1, source_table="t", payload=payload) for payload in payloads
        ]
    )["change_log"]
    expected_types = [
        ("", "boolean"),
        ("n", "number"),
        ("n", "string"),
        ("o", "object"),
        ("o", "string"),
    ]
    assert values(
        changes.profile_schema_drift(cdc_df), "field_name", "json_type", "share"
    ) == [(*field_and_type, 25.0) for field_and_type in expected_types]


def test_snapshot_reload_overwrites_only_target_partition(spark, raw_inputs):
    def make_user_inputs(*rows):
        return raw_inputs(
            user_master=[
                {"user_id": user_id, "dt": day(day_number)}
                for user_id, day_number in rows
            ]
        )

    warehouse = snapshots.create_snapshot_tables(Warehouse.scratch(spark))
    snapshots.load_snapshots(
        warehouse,
        make_user_inputs(("a", 1), ("b", 1), ("x", 2), ("a", 4)),
        DayRange(day(1), day(4)),
    )
    snapshots.load_snapshots(
        warehouse, make_user_inputs(("b", 2), ("c", 2), ("ignored", 1)), day(2)
    )
    assert values(snapshots.compute_snapshot_churn(warehouse).drop("master_name")) == [
        (day(1), 2, 2, 0),
        (day(2), 2, 1, 1),
        (day(4), 1, 1, 2),
    ]


def test_numeric_fields_accept_any_number_notation_but_not_strings(raw_inputs):
    json_literals = [
        ("1709251200000.0", "300.0"),
        ("1.7092512E12", "3e2"),
        ("1709251200000.9", "300.5"),
        ('"1"', '"300"'),
    ]
    lines = [
        make_log_line(
            "sys_event",
            f'{{"common":{{"ts":{ts}}},"logout":{{"duration":{duration}}}}}',
        )
        for ts, duration in json_literals
    ]
    lines += [
        make_log_line("sys_event", '{"common":{"ts":1e30},"logout":{"duration":1e30}}')
    ]
    lines = raw_inputs(
        log_lines=[*lines, make_log_line("charging_session", '{"stop_reason":3.0}')]
    )["log_lines"]
    assert [
        row[1:]
        for row in values(
            logs.parse_system_events(lines), "log_id", "event_time", "duration_sec"
        )
    ] == [
        (make_timestamp(1), 300),
        (make_timestamp(1), 300),
        (make_timestamp(1), None),
        (None, None),
        (None, None),
    ]
    assert values(logs.parse_charge_settlements(lines), "session_status") == [
        "ABNORMAL"
    ]


def test_parses_fractional_epoch_seconds(raw_inputs):
    workorder = change(
        "alarm_handling",
        make_timestamp(1),
        1,
        workorder_id="W1",
        create_time=make_timestamp(1).timestamp() + 0.5,
    )
    assert values(
        Views(raw_inputs(change_log=[workorder])).workorders, "create_time_wo"
    ) == [make_timestamp(1, seconds=0.5)]


def test_valid_line_with_sentinel_field_name_is_not_rejected(raw_inputs):
    lines = [
        make_log_line("sys_event", {"__seal__": value})
        for value in (1, "true", {"__seal__": []}, None)
    ]
    assert (
        values(
            logs.with_rejection_reason(raw_inputs(log_lines=lines)["log_lines"]),
            "reason",
        )
        == [None] * 4
    )


def test_cdc_load_is_idempotent_and_stores_or_quarantines_every_envelope(
    spark, tmp_path
):
    def make_envelope(data, old=None, table="accident_report"):
        return json.dumps(
            {"position": 2**60 + 1, "table": table, "ts": 0, "data": data, "old": old}
        )

    # The malformed lines are synthetic test data.
    rejection_reasons = {
        "": "BLANK",
        make_envelope({"report_id": "A"})[:-1]: "MALFORMED",
        make_envelope('{"report_id": "A"}'): "DATA_NOT_OBJECT",
        make_envelope({"order_id": "A"}): "NO_RECORD_ID",
        make_envelope({"report_id": "A"}, table="other"): "UNKNOWN_TABLE",
    }
    old_values = [{"b": None, "B": {"c": 1}}, 'say "no"', None]
    (tmp_path / "in" / f"dt={day(1)}").mkdir(parents=True)
    text = "\n".join(
        [
            *rejection_reasons,
            *(make_envelope({"report_id": 7, "new": [1]}, old) for old in old_values),
        ]
    )
    (tmp_path / "in" / f"dt={day(1)}" / "part.gz").write_bytes(
        gzip.compress(text.encode())
    )

    change_logs = ChangeLogs(spark, str(tmp_path / "out"))
    for days in (DayRange(day(1), day(2)), day(1), day(3)):
        change_logs.load(str(tmp_path / "in"), days)
    assert values(change_logs.quarantined(), "line", "reason") == sorted(
        rejection_reasons.items()
    )
    expected_row = (2**60 + 1, "7", '{"report_id":7,"new":[1]}')
    assert (
        values(change_logs.read(), "log_id", "record_id", "payload")
        == [expected_row] * 3
    )
    assert values(change_logs.read(), "old_values", "changed_fields") == [
        (None, []),
        (json.dumps(old_values[1]), []),
        ('{"b":null,"B":{"c":1}}', ["B", "b"]),
    ]
