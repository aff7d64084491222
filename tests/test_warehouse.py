"""Warehouse table writes: which data each write mode overwrites and which it must preserve."""

from __future__ import annotations

import re
from dataclasses import replace

import pytest
from pyspark.sql.functions import col, lit, raise_error, when

from tests.tables import make_timestamp, day, create_df, with_read_counter, values
from voltwarden.plans.merging import merge_into
from voltwarden.sources.warehouse import (
    TAB_SEPARATED,
    TableSpec,
    Warehouse,
    round_trip_table,
)

SCHEMA = "id string, day date, version int"
UNPARTITIONED_SPEC = TableSpec("things", "Some 'things'.", SCHEMA)
PARTITIONED_SPEC = replace(
    UNPARTITIONED_SPEC, day="day", key=("id",), version=("version",)
)
BUCKETED_SPEC = replace(PARTITIONED_SPEC, sort_by=("id", "version"), buckets=4)


def _create_table(spark, spec):
    return Warehouse.scratch(spark, spec)[spec]


def _reopen_table(table):
    """Register the table's directory under a new catalog entry, simulating a restart without a metastore."""
    root = table.folder.path.rpartition("/")[0]
    return Warehouse(table.spark, root, table.name.replace(".", "_")).create(
        table.spec
    )[table.spec]


@pytest.mark.parametrize(
    "spec", [PARTITIONED_SPEC, BUCKETED_SPEC], ids=["plain", "bucketed"]
)
def test_replace_days_overwrites_or_clears_only_target_partitions(spark, spec):
    table = _create_table(spark, spec)
    table.replace_partitions(
        create_df(
            spark,
            SCHEMA,
            [("a", day(1), 1), ("b", day(2), 1), ("c", day(3), 1), ("d", None, 1)],
        )
    )
    untouched_files = table.read([day(1)]).inputFiles()

    table.replace_days(
        create_df(spark, SCHEMA, [("b", day(2), 2), ("stray", day(1), 2)]),
        [day(2), day(3), day(4), None],
    )

    assert (
        values(table.published())
        == values(_reopen_table(table).published())
        == [("a", day(1), 1), ("b", day(2), 2)]
    )
    assert table.days() == {day(1), day(2)}
    assert table.read([day(1)]).inputFiles() == untouched_files


def test_bucketed_tables_use_snappy_orc_and_join_without_shuffle(spark):
    table = _create_table(spark, BUCKETED_SPEC)
    table.replace_partitions(
        create_df(spark, SCHEMA, [(str(i), day(1), i) for i in range(50)])
    )
    assert sorted(
        re.search(r"_(\d+)\.c\d+\.snappy\.orc$", path)[1]
        for path in table.read().inputFiles()
    ) == [f"{bucket:05d}" for bucket in range(4)]
    bucketed_df = spark.table(table.name)
    joined_df = bucketed_df.hint("merge").join(bucketed_df, "id")
    assert "Exchange" not in joined_df._jdf.queryExecution().executedPlan().toString()
    assert joined_df.count() == 50


def test_failed_replace_preserves_existing_data(spark):
    table = _create_table(spark, UNPARTITIONED_SPEC)
    table.replace(create_df(spark, SCHEMA, [("a", day(1), 1)]))
    with pytest.raises(Exception, match="disk on fire"):
        table.replace(table.read().withColumn("version", raise_error("disk on fire")))
    assert (
        values(table.published())
        == values(_reopen_table(table).published())
        == [("a", day(1), 1)]
    )

    table.replace(table.read().withColumn("version", col("version") + 1))
    assert values(table.published()) == [("a", day(1), 2)]


def test_recovers_missing_partition_after_interrupted_commit(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), "crashed").create(PARTITIONED_SPEC)
    rows = [("a", day(1), 1), ("b", day(2), 1)]
    warehouse[PARTITIONED_SPEC].replace_partitions(create_df(spark, SCHEMA, rows[:1]))
    # Simulate a mid-commit crash: day 1 is not swapped yet, and day 2 exists only in the completed staging directory.
    create_df(spark, SCHEMA, rows).write.orc(
        f"{tmp_path}/things/.spark-staging-1", partitionBy="day"
    )

    table = warehouse[PARTITIONED_SPEC]
    merge_into(table, create_df(spark, SCHEMA, [("c", day(2), 1)]))
    assert values(table.published()) == [*rows, ("c", day(2), 1)]

    table.drop_days([day(2)])
    table.repair()
    assert values(table.published()) == rows[:1]


def test_repeated_create_preserves_existing_data(spark):
    warehouse = Warehouse.scratch(spark, PARTITIONED_SPEC)
    warehouse[PARTITIONED_SPEC].replace_partitions(
        create_df(spark, SCHEMA, [("a", day(1), 1)])
    )
    assert warehouse.create(PARTITIONED_SPEC)[PARTITIONED_SPEC].read().count() == 1


def test_rejects_database_name_registered_to_another_root(spark, tmp_path):
    warehouse = (
        Warehouse(spark, str(tmp_path / "it's 100% mine"), "claimed")
        .create(UNPARTITIONED_SPEC)
        .create(UNPARTITIONED_SPEC)
    )
    with pytest.raises(ValueError, match="already belongs"):
        Warehouse(spark, str(tmp_path / "other"), warehouse.database).create()


def test_text_tables_preserve_nulls_json_and_precision(spark):
    spec = TableSpec(
        "notes",
        "Text.",
        "text string, number double, time timestamp",
        storage=TAB_SEPARATED,
    )
    rows = [
        (None, None, None),
        ("", 0.1 + 0.2, make_timestamp(10, 2.5, seconds=0.000001)),
        ('["a\tb","电池"]', 1e-12, make_timestamp(1)),
    ]
    assert values(round_trip_table(spec, create_df(spark, spec.columns, rows))) == rows


def test_merge_moves_record_to_new_partition_when_day_changes(spark):
    table = _create_table(spark, PARTITIONED_SPEC)
    merge_into(
        table,
        create_df(
            spark,
            SCHEMA,
            [
                ("a", day(-400), 1),
                ("b", day(-400), 1),
                ("c", None, 1),
                ("d", day(1), 5),
            ],
        ),
    )
    changes_df = create_df(
        spark, SCHEMA, [("a", day(2), 2), ("c", day(2), 2), ("d", day(3), 4)]
    )
    for _ in range(2):
        merge_into(table, changes_df, keys_move=True)
        assert values(table.published()) == [
            ("a", day(2), 2),
            ("b", day(-400), 1),
            ("c", day(2), 2),
            ("d", day(1), 5),
        ]


def test_retry_completes_merge_interrupted_before_partition_drop(spark, monkeypatch):
    table = _create_table(spark, PARTITIONED_SPEC)
    merge_into(table, create_df(spark, SCHEMA, [("a", day(1), 1)]))
    changes_df = create_df(spark, SCHEMA, [("a", day(2), 2)])
    with monkeypatch.context() as patch:
        patch.setattr(table, "drop_days", lambda days: None)
        merge_into(table, changes_df, keys_move=True)
    merge_into(table, changes_df, keys_move=True)
    assert values(table.published()) == [("a", day(2), 2)]


def _files(table, *days):
    return set(table.read(days or None).inputFiles())


@pytest.mark.parametrize(
    "spec", [PARTITIONED_SPEC, BUCKETED_SPEC], ids=["plain", "bucketed"]
)
def test_merge_writes_only_changed_data(spark, spec):
    def merge(*rows):
        changed_days = set()
        merge_into(
            table,
            create_df(spark, f"{SCHEMA}, is_removed boolean", rows),
            announce=changed_days.update,
        )
        return changed_days

    table = _create_table(spark, spec)
    initial_rows = [("a", day(1), 1, False), ("b", day(2), 1, False)]
    merge(*initial_rows)
    initial_files = _files(table)
    day2_files = _files(table, day(2))

    assert merge(*initial_rows, ("never stored", day(1), 1, True)) == set()
    assert _files(table) == initial_files

    assert merge(("late", day(1), 1, False)) == {day(1)}
    assert len(_files(table) - initial_files) == 1 and initial_files < _files(table)

    assert merge(
        ("a", day(1), 2, True), ("b", day(2), 0, False), ("c", day(3), 1, False)
    ) == {day(1), day(3)}
    assert _files(table) & initial_files == day2_files
    assert values(table.published()) == [
        ("b", day(2), 1),
        ("c", day(3), 1),
        ("late", day(1), 1),
    ]


def test_merge_reads_source_once_and_target_only_to_compare_and_rewrite(
    spark, monkeypatch
):
    table = _create_table(spark, PARTITIONED_SPEC)
    merge_into(
        table,
        create_df(
            spark, SCHEMA, [("a", day(1), 1), ("b", day(1), 1), ("c", day(2), 1)]
        ),
    )
    changes = [
        ("a", day(1), 2, True),
        ("idle", day(2), 1, True),
        ("d", day(2), 1, False),
        ("e", day(3), 1, False),
    ]
    source_reads, target_reads = (spark.sparkContext.accumulator(0) for _ in range(2))
    original_read = table.read
    monkeypatch.setattr(
        table, "read", lambda days: with_read_counter(original_read(days), target_reads)
    )
    merge_into(
        table,
        with_read_counter(
            create_df(spark, f"{SCHEMA}, is_removed boolean", changes), source_reads
        ),
    )
    assert values(original_read(), "id") == ["b", "c", "d", "e"]
    assert (source_reads.value, target_reads.value) == (len(changes), 2 * 3)


def test_deletes_remove_only_older_matching_rows_including_null_partition(spark):
    def merge(*rows):
        merge_into(
            table, create_df(spark, f"{SCHEMA}, note string, is_removed boolean", rows)
        )

    table = _create_table(
        spark, replace(PARTITIONED_SPEC, columns=f"{SCHEMA}, note string")
    )
    merge(
        ("a", None, 1, "x", False),
        ("b", None, 5, "x", False),
        *[("twice", day(1), 1, "x", False)] * 2,
    )
    merge()
    deletes = [
        ("a", None),
        ("b", None),
        ("twice", day(1)),
        ("never stored", day(9)),
        (None, day(1)),
    ]
    merge(
        *((key, partition_day, 2, "y", True) for key, partition_day in deletes),
        ("c", day(2), 1, None, False),
    )
    assert values(table.published()) == [("b", None, 5, "x"), ("c", day(2), 1, None)]
    assert table.days() == {None, day(2)}


def test_delete_with_null_key_is_ignored(spark):
    table = _create_table(spark, PARTITIONED_SPEC)
    for version, is_removed in [(1, False), (2, False), (3, True)]:
        merge_into(
            table,
            create_df(
                spark,
                f"{SCHEMA}, is_removed boolean",
                [(None, day(1), version, is_removed)],
            ),
        )
    assert values(table.published()) == [(None, day(1), 2)]


def test_reprocessed_partition_is_rewritten_only_if_lookup_changed(spark):
    def merge(label):
        changes_df = create_df(spark, SCHEMA, [("a", day(1), 1), ("b", day(2), 1)])
        merge_into(
            table,
            changes_df,
            enrich=lambda df: df.withColumn("label", label),
            revisit=[day(1), day(2)],
        )

    table = _create_table(
        spark, replace(PARTITIONED_SPEC, columns=f"{SCHEMA}, label string")
    )
    merge(lit("old"))
    initial_files = _files(table)
    merge(when(col("id") == "a", "old"))
    assert values(table.read(), "id", "label") == [("a", "old"), ("b", None)]
    assert _files(table) & initial_files == _files(table, day(1))


def test_merge_completes_partially_written_version(spark):
    table = _create_table(spark, PARTITIONED_SPEC)
    merge_into(table, create_df(spark, SCHEMA, [("a", day(1), 1)]))
    merge_into(table, create_df(spark, SCHEMA, [("a", day(1), 1)] * 3))
    assert table.read().count() == 3


def test_committed_task_output_from_failed_append_is_not_published(spark, tmp_path):
    table = Warehouse(spark, str(tmp_path), "died_appending").create(PARTITIONED_SPEC)[
        PARTITIONED_SPEC
    ]
    merge_into(table, create_df(spark, SCHEMA, [("a", day(1), 1)]))
    late_df = create_df(spark, SCHEMA, [("b", day(1), 1)])
    late_df.write.orc(
        f"{tmp_path}/things/_temporary/0/task_1_0001_m_000000", partitionBy="day"
    )
    merge_into(table, late_df)
    assert values(table.read(), "id") == ["a", "b"]


@pytest.mark.parametrize(
    "spec", [PARTITIONED_SPEC, BUCKETED_SPEC], ids=["plain", "bucketed"]
)
def test_append_to_existing_and_new_partitions_evaluates_rows_once(spark, spec):
    table = _create_table(spark, spec)
    read_counter = spark.sparkContext.accumulator(0)
    table.replace_partitions(create_df(spark, SCHEMA, [("a", day(1), 1)]))
    df = create_df(spark, SCHEMA, [("b", day(1), 1), ("c", day(2), 1), ("d", None, 1)])
    table.add(with_read_counter(df, read_counter), table.partitions_of(df))
    assert values(table.published(), "id", "day") == [
        ("a", day(1)),
        ("b", day(1)),
        ("c", day(2)),
        ("d", None),
    ]
    assert read_counter.value == 3


def test_partition_is_compacted_after_many_small_writes(spark, monkeypatch):
    monkeypatch.setattr("voltwarden.sources.warehouse.MAX_WRITES_PER_PARTITION", 3)
    table = _create_table(spark, PARTITIONED_SPEC)
    file_counts = []
    for record_id in "abcde":
        df = create_df(spark, SCHEMA, [(record_id, None, 1)])
        table.add(df, table.partitions_of(df))
        file_counts.append(len(_files(table)))
    assert file_counts == [1, 2, 3, 1, 2]
    assert values(table.read(), "id") == list("abcde")
