"""Tests for restating and archiving daily partitions with late-arriving telemetry."""

from __future__ import annotations

import pytest

from tests.tables import OTHER_VIN, VIN, make_timestamp, day, make_telemetry_row, values
from voltwarden.plans import restatement, retention
from voltwarden.sources.warehouse import Warehouse


def test_restatement_preserves_published_values_and_unaffected_partitions(
    spark, raw_inputs
):
    rows = [
        make_telemetry_row(make_timestamp(1, 8), odometer=100, speed=9.0),
        make_telemetry_row(make_timestamp(1, 9), odometer=110, speed=9.0),
        make_telemetry_row(
            make_timestamp(1, 9), received=make_timestamp(3), odometer=120, speed=9.0
        ),
        make_telemetry_row(
            make_timestamp(1, 10), received=make_timestamp(4), odometer=150, speed=9.0
        ),
        make_telemetry_row(
            make_timestamp(1, 10), received=make_timestamp(2), vin=OTHER_VIN
        ),
        make_telemetry_row(make_timestamp(2, 8)),
    ]
    telemetry = raw_inputs(telemetry=rows)["telemetry"]
    tables = (restatement.ODOMETER_SAMPLES, restatement.PUBLISHED_MILEAGE)
    warehouse = Warehouse.scratch(spark, *tables)
    restatement.publish_on_time(warehouse, telemetry)
    assert restatement.get_restated_days(warehouse).isEmpty()
    unaffected_files = [
        warehouse[table].read([day(2)]).inputFiles() for table in tables
    ]

    expected = [
        (VIN, day(1), 2, 3, 1.0, 5.0, day(4)),
        (OTHER_VIN, day(1), 0, 1, 0.0, 0.0, day(2)),
    ]
    for _ in range(2):
        restatement.restate_late(warehouse, telemetry)
        assert values(restatement.get_restated_days(warehouse)) == expected
    assert [
        warehouse[table].read([day(2)]).inputFiles() for table in tables
    ] == unaffected_files

    restatement.publish_on_time(warehouse, telemetry)
    assert values(restatement.get_restated_days(warehouse)) == expected


@pytest.fixture
def tiers(spark):
    warehouse = Warehouse.scratch(
        spark, retention.HOT_TELEMETRY, retention.COLD_TELEMETRY
    )
    return warehouse[retention.HOT_TELEMETRY], warehouse[retention.COLD_TELEMETRY]


def test_archiving_keeps_cutoff_day_in_hot_tier_and_merges_late_rows(raw_inputs, tiers):
    hot_table, cold_table = tiers
    duplicate_row = make_telemetry_row(make_timestamp(-365), received=make_timestamp(1))
    telemetry = raw_inputs(
        telemetry=[
            duplicate_row,
            duplicate_row,
            make_telemetry_row(make_timestamp(-364), received=make_timestamp(1)),
            make_telemetry_row(None, received=make_timestamp(1)),
        ]
    )["telemetry"]
    for _ in range(2):
        retention.store_telemetry(hot_table, telemetry)
    assert retention.archive_old_days(hot_table, cold_table, today=day(1)) == {
        day(-365)
    }
    assert retention.archive_old_days(hot_table, cold_table, today=day(1)) == set()

    late_row = make_telemetry_row(
        make_timestamp(-365), received=make_timestamp(1), vin=OTHER_VIN
    )
    retention.store_telemetry(
        hot_table,
        raw_inputs(telemetry=[duplicate_row, duplicate_row, late_row])["telemetry"],
    )
    retention.archive_old_days(hot_table, cold_table, today=day(1))
    assert values(retention.summarize_storage_tiers(hot_table, cold_table)) == [
        (day(-365), "COLD", 3, 2),
        (day(-364), "HOT", 1, 1),
        (day(1), "HOT", 1, 1),
    ]


def test_hot_rows_are_retained_when_archive_verification_fails(
    raw_inputs, tiers, monkeypatch
):
    hot_table, cold_table = tiers
    retention.store_telemetry(
        hot_table,
        raw_inputs(
            telemetry=[
                make_telemetry_row(make_timestamp(-400), received=make_timestamp(1))
            ]
        )["telemetry"],
    )
    monkeypatch.setattr(cold_table, "replace_partitions", lambda df: None)
    with pytest.raises(RuntimeError, match="lacks messages"):
        retention.archive_old_days(hot_table, cold_table, today=day(1))
    assert hot_table.read().count() == 1
