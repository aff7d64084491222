"""Boundary tests for business rules, with hand-calculated expected values."""

from __future__ import annotations

import hashlib

import pytest

from tests.tables import (
    OTHER_VIN,
    VIN,
    make_timestamp,
    change,
    day,
    create_df,
    make_log_line,
    make_log_row,
    make_telemetry_row,
    values,
)
from voltwarden.analyses import batteries, places, stations, terminals, trips
from voltwarden.dimensions.vehicles import with_vehicle
from voltwarden.facts.battery import extreme_samples
from voltwarden.plans.views import Views
from voltwarden.sources import logs
from voltwarden.summaries.driving import aggregate_running_trailing
from voltwarden.summaries.response import aggregate_response_daily


@pytest.fixture
def views(raw_inputs):
    return lambda **tables: Views(raw_inputs(**tables))


def _make_reports(*variants: dict, every: float = 30, **common_fields) -> list[dict]:
    """Build one telemetry row per variant, in time order and spaced `every` seconds apart."""
    return [
        make_telemetry_row(
            make_timestamp(1, seconds=every * index), **common_fields, **variant
        )
        for index, variant in enumerate(variants)
    ]


def _collect_in_time_order(df, *columns, time_col="collect_time"):
    return [
        row[1] if len(columns) == 1 else row[1:]
        for row in values(df, time_col, *columns)
    ]


def test_gps_validity_and_quality_flags(views):
    positions = [
        {"lat": 0, "lon": 1},
        {"lat": 1, "lon": 181_000_000},
        {},
        {"lat": 90_000_000, "lon": 1},
        {"gps_status": 1},
    ]
    running_df = views(
        telemetry=_make_reports(*positions, total_voltage=1, soc=1)
    ).running
    expected_flags = [
        (0, "GPS_DRIFT"),
        (0, "NORMAL"),
        (1, "NORMAL"),
        (1, "NORMAL"),
        (0, "NORMAL"),
    ]
    assert (
        _collect_in_time_order(running_df, "is_valid_gps", "data_quality_flag")
        == expected_flags
    )


def test_only_running_fact_requires_full_length_vin(views):
    fleet_views = views(
        telemetry=[
            make_telemetry_row(make_timestamp(1), vin=VIN[:16], cell_volt_list=[3600])
        ]
    )
    assert (fleet_views.running.count(), fleet_views.cells.count()) == (0, 1)


def test_deduplication_keeps_latest_report_even_with_fewer_fields(views):
    original_report = make_telemetry_row(
        make_timestamp(1), cell_volt_list=[3600], fault_codes=["X"], speed=10.0
    )
    fleet_views = views(
        telemetry=[
            original_report,
            original_report,
            make_telemetry_row(
                make_timestamp(1), received=make_timestamp(2), speed=11.0
            ),
        ]
    )
    assert (
        values(fleet_views.running, "speed"),
        fleet_views.cells.count(),
        fleet_views.alarms.count(),
    ) == ([11.0], 0, 0)


def test_cell_thresholds_are_exclusive(views):
    voltage_cases = [{"cell_volt_list": [3605, 3605 + spread]} for spread in (100, 101)]
    temp_cases = [
        {"cell_volt_list": [3600], "probe_temp_list": raw_temps}
        for raw_temps in ([95], [96], [60, 70], [60, 71, None])
    ]
    flags = _collect_in_time_order(
        views(telemetry=_make_reports(*voltage_cases, *temp_cases)).cells,
        "is_voltage_abnormal",
        "is_temp_abnormal",
    )
    assert flags == [(0, 0), (1, 0), (0, 0), (0, 1), (0, 0), (0, 1)]


def test_extreme_value_thresholds_are_exclusive(raw_inputs):
    temp_cases = [
        {"max_temp_value": high, "min_temp_value": low}
        for high, low in [(100, None), (101, None), (75, 60), (76, 60)]
    ]
    rows = _make_reports(
        {"min_voltage_value": 3600},
        {"min_voltage_value": 3599},
        *temp_cases,
        max_voltage_value=3750,
    )
    flags = _collect_in_time_order(
        extreme_samples(raw_inputs(telemetry=rows)["telemetry"]),
        "is_consistency_risk",
        "is_thermal_risk",
    )
    assert flags == [(0, 0), (1, 0), (0, 0), (0, 1), (0, 0), (0, 1)]


def test_charging_thresholds_are_exclusive(views):
    readings = [
        {"probe_temp_list": [90]},
        {"probe_temp_list": [91]},
        {"total_current": 8000},
        {"total_current": 7999},
    ]
    monitor_df = views(
        telemetry=_make_reports(*readings, charger_id="P1", charge_status=1)
    ).monitor
    assert _collect_in_time_order(monitor_df, "is_over_temp", "is_over_current") == [
        (0, 0),
        (1, 0),
        (0, 0),
        (0, 1),
    ]


def test_sample_falls_back_to_earlier_open_session(views):
    sessions = [
        make_log_row(
            1, session_id="endless", vin=VIN, plug_in_time=make_timestamp(1, seconds=30)
        ),
        make_log_row(
            1,
            session_id="brief",
            vin=VIN,
            plug_in_time=make_timestamp(1, seconds=60),
            pull_out_time=make_timestamp(1, seconds=90),
        ),
    ]
    fleet_views = views(
        telemetry=_make_reports({}, {}, {}, {}, charger_id="P1", charge_status=2),
        charge_sessions=sessions,
    )
    assert _collect_in_time_order(fleet_views.monitor, "session_id") == [
        None,
        "endless",
        "brief",
        "endless",
    ]


def test_samples_after_midnight_roll_up_to_session_date_without_join_fanout(views):
    session_times = {
        "plug_in_time": make_timestamp(0, 23.9),
        "start_charge_time": make_timestamp(0, 23.9),
        "end_charge_time": make_timestamp(1, 0.4),
    }
    fleet_views = views(
        telemetry=_make_reports(
            {}, {}, {}, charger_id="P1", charge_status=1, probe_temp_list=[91]
        ),
        charge_sessions=[
            make_log_row(
                1, session_id="C1", vin=VIN, charged_energy=2500, **session_times
            )
        ],
    )
    columns = (
        "stat_date",
        "total_charged_energy",
        "avg_charging_power",
        "slow_charge_cnt",
        "over_temp_cnt",
    )
    assert values(fleet_views.charging_days, *columns) == [(day(0), 25.0, 50.0, 1, 3)]


def test_session_minutes_are_truncated_toward_zero(views):
    sessions = [
        make_log_row(
            1,
            session_id=session_id,
            start_charge_time=make_timestamp(1),
            end_charge_time=make_timestamp(1, seconds=seconds),
            charged_energy=119,
        )
        for session_id, seconds in [("a", 119), ("b", 0), ("c", -119)]
    ]
    actual = values(
        views(charge_sessions=sessions).sessions,
        "session_id",
        "charge_duration_min",
        "avg_power",
    )
    assert actual == [("a", 1, 36.0), ("b", 0, None), ("c", -1, None)]


def test_unknown_and_duplicate_fault_codes_are_retained(views):
    known_fault = {
        "code": "A",
        "kind": "FAULT",
        "dt": day(1),
        "fault": {"system_module": "BMS", "risk_level": 1},
    }
    alarms_df = views(
        telemetry=[
            make_telemetry_row(
                make_timestamp(1), fault_codes=["A", "A", "a"], alarm_level=3
            )
        ],
        code_books=[known_fault],
    ).alarms
    assert values(alarms_df, "fault_category", "fault_level") == [
        (None, 3),
        ("BATTERY", 3),
        ("BATTERY", 3),
    ]
    assert hashlib.md5(
        f"{VIN}2024-03-01 00:00:00.000000A".encode()
    ).hexdigest() in values(alarms_df, "alarm_record_id")


def test_only_vehicles_in_first_snapshot_are_backdated(spark, views):
    master_rows = [{"vin": VIN, "dt": day(1)}, {"vin": OTHER_VIN, "dt": day(2)}]
    events_df = create_df(
        spark, "vin string, day date", [(VIN, day(-300)), (OTHER_VIN, day(1))]
    )
    surrogate_keys = values(
        with_vehicle(events_df, views(vehicle_master=master_rows).vehicles, "day"),
        "vin",
        "vehicle_sk",
    )
    assert surrogate_keys == [
        (VIN, hashlib.md5(f"{VIN}2020-01-01".encode()).hexdigest()),
        (OTHER_VIN, "-1"),
    ]


def test_daily_mileage_duration_and_energy(views):
    odometer_readings = [{"odometer": reading} for reading in (1000, 1010, 1030)]
    fleet_views = views(
        telemetry=_make_reports(
            *odometer_readings,
            speed=50.0,
            vehicle_status=1,
            total_voltage=4000,
            total_current=9000,
        )
    )
    columns = (
        "total_mileage",
        "driving_duration_min",
        "trip_count",
        "energy_consumption_kwh",
    )
    assert values(fleet_views.running_days, *columns) == [(3.0, 1, 1, 1.0)]


def test_driving_score_and_risk_levels(views):
    risk_types = [
        "HARD_BRAKE",
        "RAPID_ACCEL",
        "SHARP_TURN",
        "SPEEDING",
        "FATIGUE",
        "NO_SEATBELT",
    ]
    mixed_events = [
        make_log_row(
            1, vin=VIN, event_time=make_timestamp(1), risk_type=risk_type, g_value=g
        )
        for risk_type, g in zip(risk_types, [0.6, 0.4, None] * 2)
    ]
    fatigue_events = [
        make_log_row(
            1, vin=OTHER_VIN, event_time=make_timestamp(1, hour), risk_type="FATIGUE"
        )
        for hour in range(21)
    ]
    daily_df = views(risk_events=mixed_events + fatigue_events).behavior_days
    assert values(
        daily_df, "driving_score", "high_risk_cnt", "medium_risk_cnt", "low_risk_cnt"
    ) == [(-5, 0, 0, 21), (87.5, 2, 2, 2)]


def test_consistency_score(views):
    health_df = views(
        telemetry=[
            make_telemetry_row(
                make_timestamp(1), cell_volt_list=[3600, 3700], probe_temp_list=[60, 70]
            )
        ]
    ).health_days
    assert values(health_df, "consistency_score") == [pytest.approx(75)]


def test_trailing_month_window_spans_31_dates(spark, views):
    fleet_views = views(
        telemetry=[
            make_telemetry_row(make_timestamp(day_number)) for day_number in (0, 1, 31)
        ]
    )
    stat_dates_df = create_df(spark, "stat_date date", [(day(31),)])
    assert values(
        aggregate_running_trailing(
            fleet_views.running_days,
            fleet_views.behavior_days,
            fleet_views.health_days,
            stat_dates_df,
        ),
        "active_days",
    ) == [2]


def test_response_sla_and_backlog(views):
    def make_workorder(workorder_id, lag_seconds, close_time):
        times = {
            "create_time": make_timestamp(1, 12),
            "alarm_trigger_time": make_timestamp(1, 12, seconds=-lag_seconds),
            "close_time": close_time,
        }
        return change(
            "alarm_handling", make_timestamp(1), 1, workorder_id=workorder_id, **times
        )

    workorders_df = views(
        change_log=[
            make_workorder("a", 300, make_timestamp(2, 12)),
            make_workorder("b", 301, None),
            make_workorder("c", 0, make_timestamp(0)),
        ]
    ).workorders
    columns = (
        "stat_date",
        "closed_workorder_cnt",
        "pending_workorder_cnt",
        "response_sla_compliance_cnt",
        "timeout_cnt",
    )
    assert values(aggregate_response_daily(workorders_df), *columns) == [
        (day(0), 1, 0, 0, 0),
        (day(1), 0, 2, 2, 1),
        (day(2), 1, 1, 0, 0),
    ]


def test_trips_span_midnight_and_split_on_gaps_over_30_minutes(views):
    times = [
        make_timestamp(0, 23, 45),
        make_timestamp(1, 0, 15),
        make_timestamp(1, 0, 45, 0.001),
    ]
    running_df = views(
        telemetry=[make_telemetry_row(time, vehicle_status=1) for time in times]
    ).running
    assert values(trips.sessionize_trips(running_df), "trip_no", "sample_cnt") == [
        (1, 2),
        (2, 1),
    ]


def test_manoeuvre_thresholds_are_inclusive_and_configurable(raw_inputs):
    telemetry_df = raw_inputs(
        telemetry=_make_reports(
            *({"speed": speed} for speed in (70.3, 50.3, 70.24, 90.15)), every=10
        )
    )["telemetry"]
    assert values(
        trips.detect_risky_manoeuvres(telemetry_df), "event_type", "end_speed"
    ) == [("HARD_ACCEL", 90.2), ("HARD_BRAKE", 50.3)]
    urban_thresholds = trips.RiskThresholds(
        harsh_change_per_second=3, speed_limit=50, speeding_seconds=30
    )
    assert values(
        trips.detect_risky_manoeuvres(telemetry_df, urban_thresholds),
        "event_type",
        "sample_cnt",
    ) == [("SPEEDING", 4)]


def test_peak_occupancy_lasts_until_next_net_change(views):
    intervals = [(11, 30), (12, 13), (14, 25), (25, None), (19, None), (23, None)]
    sessions = [
        make_log_row(
            1,
            session_id=str(index),
            station_id="S1",
            plug_in_time=make_timestamp(1, 11, start_minute),
            pull_out_time=end_minute and make_timestamp(1, 11, end_minute),
        )
        for index, (start_minute, end_minute) in enumerate(intervals)
    ]
    assert values(
        stations.find_peak_occupancy(views(charge_sessions=sessions).sessions),
        "peak_cnt",
        "duration_min",
    ) == [(4, 7.0)]


def test_spread_increase_uses_last_voltage_spread_of_each_day(raw_inputs):
    end_of_day_spreads = {VIN: [90, 100, 120, 80, 100], OTHER_VIN: [40, 30, 20, 10, 60]}
    rows = [
        make_telemetry_row(
            make_timestamp(day_number, hour),
            vin=vin,
            min_voltage_value=0,
            max_voltage_value=spread,
        )
        for vin, spreads in end_of_day_spreads.items()
        for day_number, last_spread in enumerate(spreads)
        for hour, spread in [(9, 500 + day_number), (15, last_spread), (16, None)]
    ]
    assert values(
        batteries.find_longest_spread_increase(raw_inputs(telemetry=rows)["telemetry"]),
        "vin",
        "rise_days",
    ) == [(VIN, 2), (OTHER_VIN, 1)]


def test_weak_cell_share_excludes_missing_readings(raw_inputs):
    voltage_lists = [[3700, 3599, 3600], [3700, None, 3700], [3700], [3700, 3700]]
    telemetry_df = raw_inputs(
        telemetry=_make_reports(
            *({"cell_volt_list": voltages} for voltages in voltage_lists)
        )
    )["telemetry"]
    assert values(
        batteries.find_weak_cells(telemetry_df),
        "cell_no",
        "reading_cnt",
        "weak_share",
        "max_drop_mv",
    ) == [(2, 2, 50.0, 101)]


def test_uptime_merges_overlapping_connections_and_splits_at_midnight(raw_inputs):
    def make_logout_line(logout_time, duration_seconds):
        common = {"vin": VIN, "ts": int(logout_time.timestamp() * 1000)}
        return make_log_line(
            "sys_event",
            {
                "common": common,
                "event_type": "LOGOUT",
                "logout": {"duration": duration_seconds},
            },
        )

    events_df = logs.parse_system_events(
        raw_inputs(
            log_lines=[
                make_logout_line(make_timestamp(1, seconds=100), 300),
                make_logout_line(make_timestamp(1, seconds=150), 100),
            ]
        )["log_lines"]
    )
    assert values(
        terminals.compute_daily_uptime(events_df),
        "stat_date",
        "online_sec",
        "logout_cnt",
    ) == [(day(0), 200, 0), (day(1), 150, 2)]


def test_winding_chain_of_adjacent_grid_cells_forms_one_hotspot(spark):
    connected_cells = [
        (y, x)
        for x in range(1, 40)
        for y in ([1, 2, 3, 4] if x % 2 else [5 if x % 4 else 0])
    ]
    event_cells = [*connected_cells, (8, 8)] * 3 + [(6, 7), (7, 7)] * 2
    events_df = create_df(
        spark,
        "vin string, lat double, lon double",
        [(VIN, 10.005 + y / 100, x / 100) for y, x in event_cells],
    )
    hotspots = values(
        places.find_hotspots(events_df)
        .select("hotspot_y", "hotspot_x", "hotspot_cell_cnt")
        .distinct()
    )
    assert hotspots == [(1000, 4, len(connected_cells)), (1008, 8, 1)]
