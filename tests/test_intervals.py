"""Tests for the interval operators against brute-force reference implementations."""

from __future__ import annotations

import random
from datetime import UTC, datetime, timedelta

from tests.tables import make_timestamp, day, create_df, values
from voltwarden.operators.intervals import (
    compute_peak_hour_load,
    join_within_time_window,
    join_covering_interval,
    compute_occupancy,
    split_by_day,
)

INTERVAL_SCHEMA = "key string, begins timestamp, ends timestamp, id int"
POINT_SCHEMA = "key string, time timestamp"


def _generate_timestamp(rng: random.Random) -> datetime:
    return make_timestamp(
        rng.choice([1, 2, 4]),
        rng.choice([0, 23]),
        rng.randrange(0, 65, 5),
        rng.choice([0, 0.5]),
    )


def _generate_intervals() -> list[tuple]:
    """Generate nested, overlapping, duplicate, negative-duration, centuries-long and open-ended intervals."""
    rng = random.Random(5)
    rows = []
    for interval_id in range(200):
        start = _generate_timestamp(rng)
        minutes = rng.choice([-5, 0, 1, 5, 5, 10, 10, 25, 60, 3000, 10**8, None])
        end = None if minutes is None else start + timedelta(minutes=minutes)
        rows.append((rng.choice("aaaaaabc"), start, end, interval_id))
    return [
        *rows,
        (None, make_timestamp(1), make_timestamp(9), 998),
        ("a", None, make_timestamp(9), 999),
    ]


def _generate_points() -> list[tuple]:
    rng = random.Random(6)
    return sorted(
        {
            (
                rng.choice("abcd"),
                _generate_timestamp(rng) + timedelta(minutes=rng.choice([0, 2, 200])),
            )
            for _ in range(600)
        }
    )


def _find_containing_intervals(key: str, time: datetime) -> list[tuple]:
    return [
        row
        for row in _generate_intervals()
        if row[0] == key and row[1] and row[1] <= time and (not row[2] or time < row[2])
    ]


def test_each_point_joins_highest_ranked_covering_interval(spark):
    joined_df = join_covering_interval(
        create_df(spark, POINT_SCHEMA, _generate_points()),
        create_df(spark, INTERVAL_SCHEMA, _generate_intervals()),
        "key",
        "time",
        "begins",
        "ends",
        ["begins", "id"],
    )
    expected = [
        (
            *point,
            max(
                ((row[1], row[3]) for row in _find_containing_intervals(*point)),
                default=(None, None),
            )[1],
        )
        for point in _generate_points()
    ]
    assert values(joined_df, "key", "time", "covering.id") == expected


def test_occupancy_counts_active_intervals(spark):
    segments = values(
        compute_occupancy(
            create_df(spark, INTERVAL_SCHEMA, _generate_intervals()),
            "key",
            "begins",
            "ends",
        )
    )
    for key, time in _generate_points():
        active_counts = [
            count
            for k, start, end, count in segments
            if k == key and start <= time and (not end or time < end)
        ]
        assert (active_counts or [0]) == [len(_find_containing_intervals(key, time))]
    assert all(a[3] != b[3] for a, b in zip(segments, segments[1:]) if a[0] == b[0])


def test_peak_hour_load_sums_all_overlaps(spark):
    def sum_overlap_seconds(key, hour_start):
        hour_end = hour_start + timedelta(hours=1)
        bounded_intervals = [
            (start, end)
            for k, start, end, _ in _generate_intervals()
            if k == key and start and end
        ]
        return sum(
            max(0, (min(end, hour_end) - max(start, hour_start)).total_seconds())
            for start, end in bounded_intervals
        )

    key_days = [
        (key, day_number) for key in "abcd" for day_number in (0, 1, 2, 3, 4, 30)
    ]
    days_df = create_df(
        spark,
        "key string, day date",
        [(key, day(day_number)) for key, day_number in key_days],
    )
    peaks = compute_peak_hour_load(
        create_df(spark, INTERVAL_SCHEMA, _generate_intervals()),
        "key",
        "begins",
        "ends",
        days_df,
        "day",
    )
    assert values(peaks) == [
        (
            key,
            day(n),
            max(
                sum_overlap_seconds(key, make_timestamp(n, hour)) for hour in range(24)
            ),
        )
        for key, n in key_days
    ]


def test_interval_ending_at_midnight_excludes_next_day(spark):
    daily_intervals = split_by_day(
        create_df(
            spark, INTERVAL_SCHEMA, [("a", make_timestamp(1, 23), make_timestamp(3), 1)]
        ),
        "begins",
        "ends",
        "day",
    )
    assert values(daily_intervals, "day", "begins", "ends") == [
        (day(1), make_timestamp(1, 23), make_timestamp(2)),
        (day(2), make_timestamp(2), make_timestamp(3)),
    ]


def test_time_window_join_includes_both_bounds(spark):
    origin = datetime(2024, 3, 1, tzinfo=UTC)
    points = [
        ("a", origin + timedelta(seconds=half_seconds / 2))
        for half_seconds in range(-40, 80)
    ]
    anchors = [
        ("a", origin + timedelta(seconds=second)) for second in (0, 0.5, 3, 7, 11.5, 19)
    ]
    joined_df = join_within_time_window(
        create_df(spark, POINT_SCHEMA, points),
        "time",
        create_df(spark, "key string, anchor timestamp", anchors),
        "anchor",
        "key",
        5,
        2,
        "inner",
    )
    expected = [
        (time, anchor)
        for _, time in points
        for _, anchor in anchors
        if -5 <= (time - anchor).total_seconds() <= 2
    ]
    assert values(joined_df, "time", "anchor") == expected
