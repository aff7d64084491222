"""Tests for record versioning, SCD Type 2 history, order statistics and connected components."""

from __future__ import annotations

import random
import statistics

import pytest

from tests.tables import day, create_df, values
from voltwarden.operators.combine import align
from voltwarden.operators.components import connected_components
from voltwarden.operators.history import (
    OPEN_END,
    build_history,
    extend_history,
    join_version,
    versions_on,
    with_active_version_count,
)
from voltwarden.operators.statistics import (
    exact_median,
    lag_months,
    top_n_per_group,
    trimmed_mean,
)
from voltwarden.operators.versions import latest, reconcile

STATE_SCHEMA = "key string, plate string, colour string, start_date date"
SNAPSHOTS = [
    ("a", "X", "red", day(1)),
    ("a", "X", "blue", day(2)),
    ("a", None, "blue", day(3)),
    ("a", None, "blue", day(4)),
    ("a", "X", "green", day(6)),
    ("b", "Y", "red", day(2)),
]
EXPECTED_HISTORY = [
    ("a", None, "blue", day(3), day(5)),
    ("a", "X", "green", day(6), OPEN_END),
    ("a", "X", "red", day(1), day(2)),
    ("b", "Y", "red", day(2), OPEN_END),
]


def test_latest_keeps_entire_row_and_ranks_nulls_lowest(spark):
    df = create_df(
        spark,
        "key string, version int, value string",
        [("a", None, "x"), ("a", 1, None), (None, 1, "y"), (None, 2, "z")],
    )
    assert values(latest(df, ["key"], ["version"])) == [(None, 2, "z"), ("a", 1, None)]


@pytest.mark.parametrize(
    ("broadcast_limit", "join"), [(4, "BroadcastHashJoin"), (3, "SortMergeJoin")]
)
def test_reconcile_applies_only_newer_versions(
    spark, monkeypatch, broadcast_limit, join
):
    monkeypatch.setattr(
        "voltwarden.operators.versions.MAX_BROADCAST_KEYS", broadcast_limit
    )
    stored_rows = [
        (None, 2, "old"),
        ("same", 2, "old"),
        ("same", 2, "old"),
        ("older", 2, "old"),
        ("gone", 2, "old"),
    ]
    changes = [
        (None, 3, "new", False),
        ("same", 2, "new", False),
        ("older", 1, None, True),
        ("gone", 3, None, True),
    ]
    schema = "key string, version int, value string"
    retained_df, _, upserts_df = reconcile(
        create_df(spark, schema, [*stored_rows, ("untouched", 1, "old")]),
        create_df(
            spark,
            f"{schema}, is_removed boolean",
            [*changes, ("unseen", 1, "new", False)],
        ),
        ["key"],
        ["version"],
    )
    assert values(retained_df) == [
        ("older", 2, "old"),
        ("same", 2, "old"),
        ("same", 2, "old"),
        ("untouched", 1, "old"),
    ]
    assert values(upserts_df) == [(None, 3, "new"), ("unseen", 1, "new")]
    assert join in retained_df._jdf.queryExecution().sparkPlan().toString()


def test_history_adds_versions_only_when_tracked_columns_change(spark):
    assert (
        values(
            build_history(create_df(spark, STATE_SCHEMA, SNAPSHOTS), "key", ["plate"])
        )
        == EXPECTED_HISTORY
    )


def test_daily_merges_and_replays_match_full_backfill(spark):
    history = []
    for day_number in (1, 2, 3, 3, 4, 5, 6, 6):
        snapshot_df = create_df(
            spark, STATE_SCHEMA, [row for row in SNAPSHOTS if row[3] == day(day_number)]
        )
        history = values(
            extend_history(
                create_df(spark, f"{STATE_SCHEMA}, end_date date", history),
                snapshot_df,
                "key",
                ["plate"],
                day(day_number),
            )
        )
    assert history == EXPECTED_HISTORY


def test_version_start_and_end_dates_are_inclusive(spark):
    history = create_df(spark, f"{STATE_SCHEMA}, end_date date", EXPECTED_HISTORY)
    lookup_keys = [
        ("a", day(0)),
        ("a", day(2)),
        ("a", day(3)),
        ("a", None),
        ("z", day(3)),
    ]
    df = create_df(spark, "key string, day date", lookup_keys)
    assert [
        row[2]
        for row in values(
            join_version(df, history, "key", "day"), "key", "day", "colour"
        )
    ] == [None, None, "red", "blue", None]
    assert values(versions_on(history, day(5)), "colour") == ["blue", "red"]
    calendar = create_df(
        spark, "day date", [(day(day_number),) for day_number in (0, 1, 2, 3)]
    )
    assert values(
        with_active_version_count(calendar, history, "day", "size"), "size"
    ) == [0, 1, 2, 2]


def test_align_keeps_keys_from_all_inputs(spark):
    left = create_df(spark, "key int, x int", [(1, 10), (2, 20)])
    right = create_df(spark, "key int, y int", [(2, 5), (3, 6)])
    assert values(align(["key"], left, right)) == [
        (1, 10, None),
        (2, 20, 5),
        (3, None, 6),
    ]


def test_median_is_exact(spark):
    rng = random.Random(2)
    groups = {
        size: [rng.randrange(-3, 6) for _ in range(size)] for size in range(1, 30)
    }
    rows = [
        (size, value)
        for size, group_values in groups.items()
        for value in [*group_values, None]
    ]
    medians = exact_median(
        create_df(spark, "key int, value int", rows), ["key"], "value", "median"
    )
    assert values(medians) == [
        (size, statistics.median(group_values)) for size, group_values in groups.items()
    ]


def test_trimmed_mean_removes_one_value_at_each_end(spark):
    groups = {"pair": [1, 2], "spread": [10, 20, 30, 100], "tied": [5, 5, 5]}
    df = create_df(
        spark,
        "key string, value int",
        [
            (key, value)
            for key, group_values in groups.items()
            for value in group_values
        ],
    )
    assert values(df.groupBy("key").agg(trimmed_mean("value"))) == [
        ("pair", None),
        ("spread", 25),
        ("tied", 5),
    ]


def test_top_n_keeps_all_ties_with_equal_rank(spark):
    df = create_df(
        spark, "key string, score int", [("a", score) for score in (9, 7, 7, 7, 1)]
    )
    assert values(top_n_per_group(df, ["key"], "score", 2, "place"), "place") == [
        1,
        2,
        2,
        2,
    ]


def test_lag_months_returns_null_for_missing_month(spark):
    monthly_df = create_df(
        spark,
        "key string, month date, value int",
        [("a", day(1).replace(month=m), m) for m in (1, 2, 4)],
    )
    assert values(monthly_df, "value", lag_months("value", "key", "month", 1)) == [
        (1, None),
        (2, 1),
        (4, None),
    ]


def test_connected_components_on_long_chain_star_and_ring_graphs(spark):
    nodes = random.Random(4).sample(range(1000), 400)
    chain = nodes[:300]
    star = nodes[300:380]
    ring = nodes[380:]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], node) for node in star),
        *zip(ring, [*ring[1:], ring[0]]),
        (5000, 5000),
    ]
    roots = connected_components(create_df(spark, "a int, b int", edges * 2), "a", "b")
    assert values(roots) == sorted(
        (node, min(component))
        for component in (chain, star, ring)
        for node in component
        if node != min(component)
    )
