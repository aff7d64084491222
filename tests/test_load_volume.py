"""Tests that loads avoid unnecessary shuffling and materialization of wide telemetry rows."""

from __future__ import annotations

from tests.tables import (
    OTHER_VIN,
    VIN,
    make_timestamp,
    day,
    create_df,
    make_telemetry_row,
    values,
)
from voltwarden.days import DayRange
from voltwarden.dimensions.vehicles import VEHICLES
from voltwarden.facts import samples
from voltwarden.facts.battery import CELLS, with_pack
from voltwarden.facts.driving import RUNNING
from voltwarden.operators import skew
from voltwarden.operators.versions import latest
from voltwarden.plans import fact_loads
from voltwarden.plans.load import Load
from voltwarden.plans.rebuild import run_steps
from voltwarden.session import stash
from voltwarden.sources.warehouse import Warehouse


def test_only_duplicated_reports_are_materialized(spark, raw_inputs, monkeypatch):
    materialized_times = []
    reports = [
        make_telemetry_row(make_timestamp(1, minutes=minute), speed=1.0)
        for minute in range(30)
    ]
    raw = raw_inputs(
        telemetry=[
            *reports,
            reports[3],
            make_telemetry_row(make_timestamp(1), make_timestamp(1, 5), speed=2.0),
            make_telemetry_row(None, make_timestamp(1)),
        ]
    )
    monkeypatch.setattr(
        fact_loads,
        "stash",
        lambda df: materialized_times.extend(values(df, "collect_time")) or stash(df),
    )
    warehouse = Warehouse.scratch(spark, VEHICLES, RUNNING)
    fact_loads.load_running(
        Load.begin(warehouse, raw, DayRange.of(day(1)), shares_samples=True)
    )
    expected = [
        (make_timestamp(1), 2.0),
        *((row["collect_time"], 1.0) for row in reports[1:]),
    ]
    assert values(warehouse[RUNNING].read(), "collect_time", "speed") == expected
    assert materialized_times == [make_timestamp(1), make_timestamp(1, minutes=3)]


def _load_and_collect_cells(raw, *day_numbers):
    warehouse = Warehouse.scratch(raw.spark, VEHICLES, CELLS)
    for day_number in day_numbers:
        run_steps(warehouse, raw, DayRange.of(day(day_number)), fact_loads.load_cells)
    return values(warehouse[CELLS].read(), "collect_time", "cell_voltages")


def test_standalone_cell_load_ranks_only_duplicated_reports(raw_inputs, monkeypatch):
    def spy_on_latest(df, *args):
        ranked_times.extend(values(df, "collect_time"))
        return latest(df, *args)

    ranked_times = []
    reports = [
        make_telemetry_row(make_timestamp(1, minutes=minute), cell_volt_list=[3300])
        for minute in range(30)
    ]
    monkeypatch.setattr(samples, "latest", spy_on_latest)
    stored_rows = _load_and_collect_cells(
        raw_inputs(telemetry=[*reports, reports[3]]), 1
    )
    assert stored_rows == [(row["collect_time"], [3.3]) for row in reports]
    assert ranked_times == [make_timestamp(1, minutes=3)] * 2


def test_standalone_cell_load_uses_latest_report_and_skips_invalid_rows(raw_inputs):
    def make_cell_report(hour, voltages, received=make_timestamp(1, 9), **fields):
        return make_telemetry_row(
            hour and make_timestamp(1, hour),
            received,
            cell_volt_list=voltages,
            **fields,
        )

    duplicate_rows = [make_cell_report(1, [3100, None])] * 3
    tied_rows = [make_cell_report(2, [3200]), make_cell_report(2, [3250])]
    cleared_rows = [
        make_cell_report(3, [3300]),
        make_cell_report(3, [], make_timestamp(1, 10)),
        make_cell_report(4, [3400]),
        make_cell_report(4, None, make_timestamp(3)),
    ]
    null_key_rows = [
        make_cell_report(None, [3500]),
        make_cell_report(5, [3500], vin=None),
    ] * 2
    stored_rows = _load_and_collect_cells(
        raw_inputs(
            telemetry=[*duplicate_rows, *tied_rows, *cleared_rows, *null_key_rows]
        ),
        1,
        2,
        3,
    )
    assert stored_rows == [
        (make_timestamp(1, 1), [3.1, None]),
        (make_timestamp(1, 2), [3.25]),
    ]


def test_pack_lookup_with_long_history_does_not_shuffle_cells(spark, monkeypatch):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 2_000)
    pack_by_date = {
        day(day_number): "B" if 70 <= day_number < 80 else "A"
        for day_number in range(1, 200)
        if day_number != 40
    }
    snapshot_rows = [
        (VIN, snapshot_date, pack_id, None)
        for snapshot_date, pack_id in pack_by_date.items()
    ]
    packs = create_df(
        session,
        "vin string, dt date, link_id string, cell_count int",
        snapshot_rows * 2,
    )
    lookup_keys = [
        (vin, day(day_number))
        for vin in (None, VIN, OTHER_VIN)
        for day_number in range(202)
    ]
    enriched_df = with_pack(
        create_df(session, "vin string, etl_date date", lookup_keys),
        packs,
        skew.Salting((VIN,), ("etl_date",)),
    )
    assert values(enriched_df) == [
        (vin, etl_date, pack_by_date.get(etl_date) if vin == VIN else None, None)
        for vin, etl_date in lookup_keys
    ]
    assert (
        "Exchange hashpartitioning"
        not in enriched_df._jdf.queryExecution().executedPlan().toString()
    )
