"""Batch-level tests for streaming jobs. Spark redelivers the last batch after a crash, so each is applied twice."""

from __future__ import annotations

from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import unix_seconds

from tests.comparing import assert_same_rows, run_sql
from tests.tables import (
    OTHER_VIN,
    make_timestamp,
    change,
    day,
    create_df,
    with_read_counter,
    make_telemetry_row,
    values,
)
from voltwarden.cross_checks import build_reference_sql
from voltwarden.operators import versions
from voltwarden.sources.warehouse import Warehouse
from voltwarden.streaming import (
    hourly_report,
    ingest,
    queries,
    receipts,
    replay,
    speeding,
    thermal_alerts,
    workorders,
)


@pytest.fixture
def delivered_twice(raw_inputs):
    """Return a generator function that yields each ``(batch_df, batch_id)`` pair twice to simulate redelivery."""

    def generate_batches(table, *row_lists):
        for batch_index, rows in enumerate(row_lists):
            yield from [(raw_inputs(**{table: rows})[table], f"test/{batch_index}")] * 2

    return generate_batches


def test_replay_delivers_equal_ranges_in_order_and_resumes_after_restart(spark):
    batches, start_offsets = [], []

    def job(stream):
        start_offsets.append(len(batches))
        return stream.writeStream.foreachBatch(
            lambda batch_df, batch_id: batches.append((batch_id, values(batch_df)))
        )

    replay.replay(
        create_df(spark, "position bigint", [(n,) for n in (8, 0, 3, 3, 2, 5)]),
        "position",
        job,
    )
    assert batches == [(0, [0, 2]), (1, [3, 3]), (2, [5, 8])]
    assert start_offsets == [0, 2]


def test_stale_change_does_not_overwrite_workorder(spark, delivered_twice):
    def make_change_batch(change_day, status, create_time):
        return [
            change(
                "alarm_handling",
                make_timestamp(change_day),
                1,
                workorder_id="W1",
                status=status,
                create_time=create_time,
            )
        ]

    warehouse = Warehouse.scratch(spark, *workorders.TABLES)
    for batch_df, _ in delivered_twice(
        "change_log",
        make_change_batch(1, "OPEN", None),
        make_change_batch(3, "CLOSED", make_timestamp(1)),
        make_change_batch(2, "ASSIGNED", make_timestamp(2)),
    ):
        workorders.apply_changes(warehouse, batch_df)
    assert values(
        warehouse[workorders.LIVE_WORKORDERS].read(), "workorder_status", "create_date"
    ) == [("CLOSED", day(1))]


def test_late_message_updates_its_hour_without_double_counting_vehicle(
    spark, delivered_twice
):
    on_time_rows = [
        make_telemetry_row(
            make_timestamp(1, 5.1), fault_codes=["A", "B"], alarm_level=3
        )
    ]
    late_rows = [
        make_telemetry_row(
            make_timestamp(1, 5.9),
            make_timestamp(366),
            vehicle_status=1,
            max_temp_value=101,
        ),
        make_telemetry_row(make_timestamp(1, 5), make_timestamp(366), vin=OTHER_VIN),
    ]
    warehouse = Warehouse.scratch(spark, *hourly_report.TABLES)
    for batch_df, batch_id in delivered_twice("telemetry", on_time_rows, [], late_rows):
        hourly_report.process_batch(
            warehouse, hourly_report.compute_message_metrics(batch_df), batch_id
        )
    assert values(warehouse[hourly_report.HOURLY_REPORT].published()) == [
        (make_timestamp(1, 5), 3, 2, 1, 2, 2, 1, 61.0)
    ]


def test_late_sample_merges_two_multi_day_episodes(spark, delivered_twice):
    minutes = range(7 * 24 * 60)
    gap_minute = len(minutes) // 2
    on_time_rows = [
        make_telemetry_row(make_timestamp(1, minutes=minute), speed=121.0)
        for minute in minutes
        if minute != gap_minute
    ]
    late_rows = [
        make_telemetry_row(
            make_timestamp(1, minutes=gap_minute), make_timestamp(9), speed=speed
        )
        for speed in (150.0, 130.0, 10.0)
    ]
    warehouse = Warehouse.scratch(spark, *speeding.TABLES)
    episode_counts = []
    for batch_df, _ in delivered_twice("telemetry", on_time_rows, late_rows):
        speeding.add_batch(warehouse, batch_df)
        episode_counts.append(warehouse[speeding.SPEEDING_EPISODES].read().count())
    assert episode_counts == [2, 2, 1, 1]
    merged_episodes = values(
        warehouse[speeding.SPEEDING_EPISODES].published().drop("vin")
    )
    assert merged_episodes == [
        (make_timestamp(1), make_timestamp(1, minutes=minutes[-1]), len(minutes), 150.0)
    ]


def test_sustained_overheating_alerts_once_across_reporting_gaps(
    spark, delivered_twice
):
    over_temp_row = make_telemetry_row(make_timestamp(1), max_temp_value=101)
    batches = [
        [over_temp_row, over_temp_row],
        [],
        [make_telemetry_row(make_timestamp(50), max_temp_value=105)],
        [
            make_telemetry_row(make_timestamp(51), max_temp_value=60),
            make_telemetry_row(make_timestamp(52)),
        ],
    ]
    warehouse = Warehouse.scratch(spark, *thermal_alerts.TABLES)
    for batch_df, batch_id in delivered_twice(
        "telemetry",
        *batches,
        [
            make_telemetry_row(
                None, make_timestamp(53), max_temp_value=90, min_temp_value=74
            )
        ],
    ):
        thermal_alerts.add_batch(
            warehouse, thermal_alerts.extract_thermal_readings(batch_df), batch_id
        )
    alerts = warehouse[thermal_alerts.THERMAL_ALERTS].published()
    assert values(alerts, "receive_time", "reason") == [
        (make_timestamp(1), "OVER_TEMP"),
        (make_timestamp(53), "TEMP_SPREAD"),
    ]


@pytest.mark.parametrize(
    "name",
    ["stream_hourly_report", "stream_speeding_episodes", "stream_thermal_alerts"],
)
def test_result_is_independent_of_batch_boundaries(
    spark, awkward_dir, monkeypatch, name
):
    monkeypatch.setattr(replay, "MIN_BATCHES", 7)
    assert_same_rows(
        getattr(queries, name)(spark, awkward_dir),
        run_sql(build_reference_sql(name), awkward_dir),
    )


def _replay(raw_inputs, rows, job, warehouse, position=None):
    position = unix_seconds("receive_time") if position is None else position
    replay.replay(
        raw_inputs(telemetry=rows)["telemetry"],
        position,
        partial(job, warehouse=warehouse),
    )


def test_second_stream_adds_to_existing_results(spark, raw_inputs):
    alternating_temp_rows = [
        make_telemetry_row(
            make_timestamp(1, minutes=minute), max_temp_value=(101, 60)[minute % 2]
        )
        for minute in range(12)
    ]
    warehouse = Warehouse.scratch(spark, *hourly_report.TABLES, *thermal_alerts.TABLES)
    for rows in (alternating_temp_rows[:6], alternating_temp_rows[2:]):
        _replay(raw_inputs, rows, hourly_report.report_hourly, warehouse)
        _replay(raw_inputs, rows, thermal_alerts.watch_batteries, warehouse)
    assert values(warehouse[hourly_report.HOURLY_REPORT].read(), "message_cnt") == [12]
    alert_msg_ids = values(warehouse[thermal_alerts.THERMAL_ALERTS].read(), "msg_id")
    assert alert_msg_ids == [row["msg_id"] for row in alternating_temp_rows[::2]]


def test_out_of_order_message_is_ingested_exactly_once(spark, raw_inputs):
    messages = [
        make_telemetry_row(make_timestamp(1, hour)) for hour in (5, 6, 7, 8, 1, 9)
    ]
    input_rows = [
        {**row, "odometer": position}
        for position, row in enumerate([*messages, messages[0], messages[4]])
    ]
    warehouse = Warehouse.scratch(spark, ingest.UNIQUE_TELEMETRY)
    _replay(
        raw_inputs,
        input_rows,
        ingest.land_unique_telemetry,
        warehouse,
        position="odometer",
    )
    assert values(warehouse[ingest.UNIQUE_TELEMETRY].read(), "msg_id") == [
        row["msg_id"] for row in messages
    ]


def test_batch_does_not_read_unrelated_partitions(spark, raw_inputs):
    def process_day(day_number):
        telemetry_rows = [
            make_telemetry_row(
                make_timestamp(day_number, seconds=second),
                speed=130.0,
                max_temp_value=101,
            )
            for second in (-30, 30)
        ]
        workorder_change = change(
            "alarm_handling",
            make_timestamp(day_number),
            day_number,
            workorder_id=f"W{day_number}",
            create_time=make_timestamp(day_number),
        )
        inputs = raw_inputs(telemetry=telemetry_rows, change_log=[workorder_change])
        batch_id = f"test/{day_number}"
        hourly_report.process_batch(
            warehouse,
            hourly_report.compute_message_metrics(inputs["telemetry"]),
            batch_id,
        )
        thermal_alerts.add_batch(
            warehouse,
            thermal_alerts.extract_thermal_readings(inputs["telemetry"]),
            batch_id,
        )
        speeding.add_batch(warehouse, inputs["telemetry"])
        workorders.apply_changes(warehouse, inputs["change_log"])

    jobs = (hourly_report, thermal_alerts, speeding, workorders)
    warehouse = Warehouse.scratch(
        spark, *(table for job in jobs for table in job.TABLES)
    )
    process_day(2)
    historical_files = list(
        Path(warehouse.root.removeprefix("file:")).glob("*/*=2024-03-0*/**/*.orc")
    )
    for file in historical_files:
        file.write_text("damaged on purpose, so that reading it fails")
    process_day(20)
    assert len(historical_files) >= 9
    assert warehouse[speeding.SPEEDING_EPISODES].days() == {day(1), day(19)}
    assert warehouse[workorders.LIVE_WORKORDERS].days() == {day(2), day(20)}


def test_replay_uses_concurrent_file_writers_to_avoid_sort(spark, monkeypatch):
    conf_key = "spark.sql.maxConcurrentOutputFileWriters"
    original_write = DataFrameWriter.parquet
    observed_limits = []
    original_limit = spark.conf.get(conf_key)
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda *args: observed_limits.append(spark.conf.get(conf_key))
        or original_write(*args),
    )
    replay.replay(
        spark.range(9), "id", lambda stream: stream.writeStream.format("noop")
    )
    assert [int(limit) > replay.MIN_BATCHES for limit in observed_limits] == [True]
    assert spark.conf.get(conf_key) == original_limit


def test_only_redelivered_messages_are_sorted(spark, raw_inputs, monkeypatch):
    def spy_latest(df, *args):
        ranked_ids.extend(values(df, "msg_id"))
        return versions.latest(df, *args)

    ranked_ids = []
    messages = [
        make_telemetry_row(make_timestamp(1, minutes=minute)) for minute in range(50)
    ]
    monkeypatch.setattr(receipts, "latest", spy_latest)
    table = Warehouse.scratch(spark, ingest.UNIQUE_TELEMETRY)[ingest.UNIQUE_TELEMETRY]
    receipts.deduplicate_batch(
        table, raw_inputs(telemetry=[*messages, messages[7]])["telemetry"], "test/0"
    )
    assert values(table.read(), "msg_id") == [row["msg_id"] for row in messages]
    assert ranked_ids == [messages[7]["msg_id"]] * 2


def test_batch_is_read_from_source_once(spark, raw_inputs):
    table = Warehouse.scratch(spark, ingest.UNIQUE_TELEMETRY)[ingest.UNIQUE_TELEMETRY]
    messages = [
        make_telemetry_row(make_timestamp(1, minutes=minute)) for minute in (10, 20, 70)
    ]
    receipts.deduplicate_batch(
        table, raw_inputs(telemetry=messages[:1])["telemetry"], "test/0"
    )

    read_counter = spark.sparkContext.accumulator(0)
    new_df = receipts.deduplicate_batch(
        table,
        with_read_counter(
            raw_inputs(telemetry=messages * 2)["telemetry"], read_counter
        ),
        "test/1",
    )
    assert values(new_df, "msg_id") == [row["msg_id"] for row in messages[1:]]
    assert values(table.read(), "msg_id") == [row["msg_id"] for row in messages]
    assert read_counter.value == 2 * len(messages)


def test_deduplication_handles_empty_batches_nulls_and_conflicting_duplicates(
    spark, raw_inputs
):
    table = Warehouse.scratch(spark, ingest.UNIQUE_TELEMETRY)[ingest.UNIQUE_TELEMETRY]
    null_fields_row = make_telemetry_row(None, make_timestamp(1), vin=None, msg_id="A")
    null_id_row = make_telemetry_row(make_timestamp(1), msg_id=None)
    conflicting_rows = [
        make_telemetry_row(make_timestamp(1), make_timestamp(1, hour), msg_id="B")
        for hour in (2, 3)
    ]
    for batch_index, rows in enumerate(
        [
            [],
            [
                null_fields_row,
                null_fields_row,
                null_id_row,
                null_id_row,
                *conflicting_rows,
            ],
            [],
            [null_fields_row],
        ]
    ):
        receipts.deduplicate_batch(
            table, raw_inputs(telemetry=rows)["telemetry"], f"test/{batch_index}"
        )
    assert values(table.read(), "msg_id", "hr") == [
        (None, "00"),
        ("A", "00"),
        ("B", "03"),
    ]


def test_retry_does_not_duplicate_partition_missing_from_catalog(spark, raw_inputs):
    table = Warehouse.scratch(spark, ingest.UNIQUE_TELEMETRY)[ingest.UNIQUE_TELEMETRY]
    messages = raw_inputs(
        telemetry=[make_telemetry_row(make_timestamp(1, hour)) for hour in (1, 2)]
    )["telemetry"]
    receipts.deduplicate_batch(table, messages, "test/0")
    spark.sql(f"ALTER TABLE {table.name} DROP PARTITION (dt = '{day(1)}', hr = '02')")
    assert table.folder.matching("*/hr=02/*.orc")
    receipts.deduplicate_batch(table, messages, "test/0")
    assert values(table.read(), "hr") == ["01", "02"]


def test_bitmap_collisions_do_not_miss_duplicates_or_drop_rows(spark, monkeypatch):
    monkeypatch.setattr(versions, "BITMAP_WORDS", 1)
    duplicate_keys = [None, *range(20)]
    df = create_df(
        spark,
        "key int",
        [(key,) for key in [*duplicate_keys, *duplicate_keys, *range(20, 300)]],
    )
    unique_df, candidates_df = versions.split_duplicate_candidates(df, ["key"])
    assert set(duplicate_keys) < set(values(candidates_df)) and not set(
        duplicate_keys
    ) & set(values(unique_df))
    assert values(unique_df.union(candidates_df)) == values(df)
