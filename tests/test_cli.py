"""Tests for the CLI and its Spark session helpers."""

from __future__ import annotations

import re
from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.tables import make_timestamp, day, make_log_line, values
from voltwarden import cli, session


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    return lambda *args: cli.main([str(arg) for arg in args])


def test_logs_are_converted_and_queried(spark, run, raw_inputs, tmp_path):
    lines = [
        make_log_line(
            "vehicle_track", {"common": {"vin": "V"}}, make_timestamp(day_number)
        )
        for day_number in (1, 2)
    ]
    run(
        "convert-logs",
        "--inputs",
        raw_inputs(log_lines=lines).folder,
        "--output",
        tmp_path / "flat",
        "--date",
        day(2),
    )
    run(
        "query",
        "stream_dedup_telemetry",
        "--inputs",
        tmp_path / "flat",
        "--output",
        tmp_path / "result",
    )
    assert values(
        spark.read.parquet(str(tmp_path / "result")), "vin", "receive_time"
    ) == [("V", make_timestamp(2))]


def test_archive_rejects_future_date_before_expiring_data(run, tmp_path):
    with pytest.raises(SystemExit, match="has not begun"):
        run(
            "archive",
            "--inputs",
            tmp_path,
            "--warehouse",
            tmp_path,
            "--database",
            "too_early",
            "--date",
            "2924-03-01",
        )


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.new_scratch_path(SimpleNamespace(sparkContext=context, conf={}))
