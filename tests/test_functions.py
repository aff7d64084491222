"""Edge-case tests for column expressions."""

from __future__ import annotations

import json
from datetime import UTC, date, datetime

import pytest
from pyspark.sql.functions import col

from tests.tables import create_df, values
from voltwarden.functions import json_text, times, units
from voltwarden.functions.aggregates import exact_sum
from voltwarden.functions.geo import to_grid_cell
from voltwarden.functions.masks import mask_middle, mask_name


@pytest.fixture
def evaluate(spark):
    """Evaluate an expression on column ``x`` for each input, preserving input order."""

    def evaluate_expression(expression, data_type, inputs):
        df = create_df(spark, f"position int, x {data_type}", list(enumerate(inputs)))
        return [
            result for _, result in values(df, "position", expression.alias("result"))
        ]

    return evaluate_expression


def test_unit_conversions_round_trip(evaluate):
    assert evaluate(units.volts("x"), "int", [3505, None]) == [350.5, None]
    assert evaluate(units.amperes("x"), "int", [9000, -(2**31)]) == [
        -100.0,
        -214749364.8,
    ]
    assert evaluate(units.celsius("x"), "int", [65]) == [25.0]
    raw_values = list(range(9000, 11_000))
    assert (
        evaluate(units.amperes.encode(units.amperes("x")), "int", raw_values)
        == raw_values
    )


def test_voltage_spread_at_threshold_does_not_exceed_it(evaluate):
    exceeds_threshold = units.cell_volts.spread(col("x") + 100, "x") > 0.1
    assert not any(evaluate(exceeds_threshold, "int", range(3000, 4300)))


def test_array_mean_is_null_when_readings_are_missing(evaluate):
    assert evaluate(
        units.celsius.mean("x"), "array<int>", [[60, 61], [60, None], [], None]
    ) == [20.5, None, None, None]


def test_exact_sum_avoids_floating_point_error(spark):
    assert values(
        create_df(spark, "km double", [(0.1,), (0.2,), (-0.3,)]).agg(exact_sum("km"))
    ) == [0.0]


def test_time_functions_use_utc_during_session_timezone_dst_gap(evaluate):
    timestamps = [
        datetime(2024, 3, 10, 2, 30, 0, 120, UTC),
        datetime(1969, 12, 31, 23, 59, 59, 500_000, UTC),
    ]
    assert evaluate(times.format_utc_timestamp("x"), "timestamp", timestamps) == [
        f"{t:%Y-%m-%d %H:%M:%S.%f}" for t in timestamps
    ]
    assert evaluate(times.utc_day("x"), "timestamp", timestamps) == [
        date(2024, 3, 10),
        date(1969, 12, 31),
    ]
    assert evaluate(times.format_utc_hour("x"), "timestamp", timestamps) == ["02", "23"]


def test_invalid_timestamps_parse_to_null(evaluate):
    texts = [
        "2024-03-10 02:30:00",
        "2024-02-30 00:00:00",
        "2024-03-10 24:00:00",
        "2024-3-1 0:0:0",
        "2024-03-10",
        "",
    ]
    expected = [datetime(2024, 3, 10, 2, 30, tzinfo=UTC), None, None, None, None, None]
    assert evaluate(times.from_utc_text("x"), "string", texts) == expected
    assert evaluate(
        times.from_epoch_millis("x"), "bigint", [2**63 - 1, -(2**63)]
    ) == [None, None]


# Synthetic test inputs, including deliberately malformed JSON.
JSON_TEXTS = [
    *(
        '{"a":1}',
        "{}",
        ' {"a":[1,{"b":null}]}\t\n',
        '{"a":1,"a":"twice"}',
        '{"a":"\\"}"}',
    ),
    *("[1,2]", '[{"a":1}]', "7", '"text"', "null", "true"),
    *(
        '{"a":1} x',
        '{"a":1}{"a":2}',
        '{"a":1},{"a":2}',
        '{"a":1}]',
        '{"a":1}}',
        '{"a":1},{"__seal__":0}]',
        "1,2",
    ),
    *(
        '{"a":1',
        '{"a":1,}',
        "{'a':1}",
        '{"a":01}',
        '{"a":{"b":NaN},"c":1}',
        '{"a":"tab\there"}',
        '{"a":"\\x"}',
        "",
    ),
]


def _try_parse_json(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return [json.loads(text, parse_constant=reject_constant)]
    except ValueError:
        return []


def test_json_validation_matches_strict_parser(evaluate):
    parsed = [_try_parse_json(text) for text in JSON_TEXTS]
    assert evaluate(json_text.is_json("x"), "string", JSON_TEXTS) == [
        bool(result) for result in parsed
    ]
    expected_is_object = [
        bool(result) and isinstance(result[0], dict) for result in parsed
    ]
    assert evaluate(json_text.is_object("x"), "string", [*JSON_TEXTS, None]) == [
        *expected_is_object,
        False,
    ]


def test_number_parsing_accepts_only_valid_numeric_strings(evaluate):
    texts = [
        "4",
        "4.0",
        "4.5",
        "1e2",
        "3000000000",
        "n/a",
        "NaN",
        "Infinity",
        "1d",
        "",
        None,
    ]
    assert evaluate(json_text.number("x"), "string", texts) == [
        4,
        4,
        4.5,
        100,
        3e9,
        *[None] * 6,
    ]
    assert evaluate(json_text.whole_number("x"), "string", texts) == [
        4,
        4,
        None,
        100,
        *[None] * 7,
    ]


def test_grid_cells_match_decimal_arithmetic(evaluate):
    raw_values = [
        boundary * 10_000 + offset
        for boundary in range(-300, 300)
        for offset in (-1, 0, 1)
    ]
    assert evaluate(to_grid_cell(units.degrees("x"), 100), "bigint", raw_values) == [
        value // 10_000 for value in raw_values
    ]


def test_mask_name_keeps_only_first_character(evaluate):
    assert evaluate(mask_name("x"), "string", [None, "", "A", "Alex", "𠮷田"]) == [
        "Unknown",
        "*",
        "A*",
        "A**",
        "𠮷**",
    ]


def test_mask_middle_preserves_length_and_masks_at_least_half(evaluate):
    identifiers = ["abcdefghijklmnopqrst"[:length] for length in range(21)]
    masked_values = evaluate(mask_middle("x", head=3, tail=4), "string", identifiers)
    for identifier, masked in zip(identifiers, masked_values):
        assert len(masked) == len(identifier) <= 2 * masked.count("*")
        assert all(
            masked_char in (original_char, "*")
            for masked_char, original_char in zip(masked, identifier)
        )
    assert masked_values[11] == "abc******jk"
