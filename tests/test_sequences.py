"""Compare the time-bucketed sequence operators with plain Python loops. Tiny buckets make most sessions span several."""

from __future__ import annotations

import random
from itertools import accumulate, groupby

import pytest
from pyspark.sql.functions import count

from tests.tables import make_timestamp, day, create_df, values
from voltwarden.functions.aggregates import TwoPhaseAggregates
from voltwarden.operators.sequences import (
    forward_fill,
    sessionize,
    find_longest_streak,
    find_consecutive_pairs,
    running_total,
    within_seconds,
)

SCHEMA = "key string, time timestamp, state int, value int"
SLOT_SIZES = [1, 7, 60, 86_400]


def _generate_series() -> list[tuple]:
    rng = random.Random(3)
    return [
        (
            key,
            make_timestamp(1, seconds=second),
            rng.choice([1, 1, 1, 1, 2, None]),
            rng.choice([1, 5, -2, 9]),
        )
        for key, num_rows in [("busy", 400), ("quiet", 25), ("single", 1)]
        for second in sorted(rng.sample(range(-500, 500), num_rows))
    ]


def _group_by_key(rows):
    return [list(group) for _, group in groupby(rows, key=lambda row: row[0])]


@pytest.mark.parametrize("slot_seconds", SLOT_SIZES)
def test_sessionize_is_independent_of_bucket_size(spark, slot_seconds):
    sessions = []
    for rows in _group_by_key(_generate_series()):
        for prev, row in zip([None, *rows], rows):
            same_session = (
                prev
                and row[2] is not None
                and row[2] == prev[2]
                and (row[1] - prev[1]).seconds <= 20
            )
            sessions[-1].append(row) if same_session else sessions.append([row])
    expected = [
        (
            session[0][0],
            session[0][1],
            session[-1][1],
            len(session),
            max(r[3] for r in session),
            sum(a[3] * b[3] for a, b in zip(session, session[1:])),
        )
        for session in sessions
    ]

    sessions_df = sessionize(
        create_df(spark, SCHEMA, _generate_series()),
        ["key"],
        "time",
        state=["state", "value"],
        continues=lambda prev, row: (prev["state"] == row["state"])
        & within_seconds("time", 20)(prev, row),
        totals=TwoPhaseAggregates(maxes={"top": "value"}),
        steps={"products": lambda prev, row: prev["value"] * row["value"]},
        slot_seconds=slot_seconds,
    )
    assert (
        values(
            sessions_df, "key", "first.time", "last.time", "row_cnt", "top", "products"
        )
        == expected
    )


@pytest.mark.parametrize("slot_seconds", SLOT_SIZES)
def test_sessionize_without_predicate_returns_one_session_per_key(spark, slot_seconds):
    steps = {"change": lambda prev, row: row["value"] - prev["value"]}
    sessions_df = sessionize(
        create_df(spark, SCHEMA, _generate_series()),
        ["key"],
        "time",
        state=["value"],
        steps=steps,
        slot_seconds=slot_seconds,
    )
    expected = [
        (rows[0][0], len(rows), rows[-1][3] - rows[0][3])
        for rows in _group_by_key(_generate_series())
    ]
    assert values(sessions_df, "key", "row_cnt", "change") == expected


@pytest.mark.parametrize("slot_seconds", SLOT_SIZES)
def test_finds_consecutive_pairs_across_buckets(spark, slot_seconds):
    def is_first_or_increasing(prev, row):
        return prev.isNull() | (row["value"] > prev["value"])

    pairs_df = find_consecutive_pairs(
        create_df(spark, SCHEMA, _generate_series()),
        ["key"],
        ["time"],
        is_first_or_increasing,
        slot_seconds,
    )
    expected = [
        (row[0], row[1], prev and prev[1])
        for rows in _group_by_key(_generate_series())
        for prev, row in zip([None, *rows], rows)
        if prev is None or row[3] > prev[3]
    ]
    assert values(pairs_df, "key", "row.time", "before.time") == expected


@pytest.mark.parametrize("slot_seconds", SLOT_SIZES)
def test_running_total_accumulates_across_buckets(spark, slot_seconds):
    totals_df = running_total(
        create_df(spark, SCHEMA, _generate_series()),
        ["key"],
        "time",
        "value",
        slot_seconds,
    )
    expected = [
        (row[0], row[1], total, next_row and next_row[1])
        for rows in _group_by_key(_generate_series())
        for row, total, next_row in zip(
            rows, accumulate(row[3] for row in rows), [*rows[1:], None]
        )
    ]
    assert values(totals_df, "key", "time", "running_total", "next_time") == expected


@pytest.mark.parametrize("slot_seconds", SLOT_SIZES)
def test_forward_fills_nulls_across_buckets(spark, slot_seconds):
    sparse_rows = [
        (key, time, state, value if state == 2 else None)
        for key, time, state, value in _generate_series()
    ]
    filled_df = forward_fill(
        create_df(spark, SCHEMA, sparse_rows), ["key"], "time", "value", slot_seconds
    )
    expected = [
        (*row[:3], filled_value)
        for rows in _group_by_key(sparse_rows)
        for row, filled_value in zip(
            rows, accumulate((row[3] for row in rows), lambda acc, x: x or acc)
        )
    ]
    assert values(filled_df) == expected


def test_longest_streak_allows_one_day_gaps_and_breaks_ties_by_earliest_start(spark):
    rows = [("a", day(n)) for n in (1, 3, 5, 6, 9)] + [
        ("b", day(n)) for n in (1, 2, 8, 9)
    ]
    streaks_df = find_longest_streak(
        create_df(spark, "key string, day date", rows), "key", "day", 2, seen=count("*")
    )
    assert values(streaks_df) == [
        ("a", 6, day(1), day(6), 4),
        ("b", 2, day(1), day(2), 2),
    ]
