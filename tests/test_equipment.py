"""Tests for charging network, pile, motor, firmware and location analyses against hand-computed results."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tests.tables import (
    OTHER_VIN,
    VIN,
    make_timestamp,
    change,
    day,
    make_log_line,
    make_log_row,
    make_telemetry_row,
    values,
)
from voltwarden.analyses import queries as analyses
from voltwarden.plans.views import Views
from voltwarden.reports.queries import charging_network_monthly
from voltwarden.sources.inputs import RawInputs
from voltwarden.summaries.queries import charge_session_peaks


@pytest.fixture
def run(spark, raw_inputs):
    return lambda query, **tables: query(spark, raw_inputs(**tables).folder)


def to_epoch_millis(timestamp):
    return int(timestamp.timestamp() * 1000)


def test_network_report_counts_all_sessions_at_each_grain(spark, large_dir):
    sessions = Views(RawInputs(spark, large_dir)).sessions.filter(
        "plug_in_date IS NOT NULL"
    )
    grain_totals = (
        charging_network_monthly(spark, large_dir)
        .groupBy("grain")
        .sum("session_cnt", "abnormal_cnt")
    )
    assert (
        values(grain_totals.drop("grain"))
        == values(sessions.agg(count("*"), F.sum("is_abnormal_stop"))) * 3
    )


def test_session_peaks_use_only_samples_within_session(run):
    def make_charging_sample(hour, amperes, celsius):
        readings = dict(
            total_voltage=4000,
            total_current=10_000 - 10 * amperes,
            probe_temp_list=[40 + celsius],
        )
        return make_telemetry_row(
            make_timestamp(1, hour), charger_id="P1", charge_status=1, **readings
        )

    sessions = [
        make_log_row(
            1,
            session_id=session_id,
            vin=VIN,
            plug_in_time=make_timestamp(1, hour),
            pull_out_time=make_timestamp(1, hour + 2),
        )
        for session_id, hour in (("busy", 1), ("silent", 8))
    ]
    telemetry = [
        make_charging_sample(1, 201, 50),
        make_charging_sample(2, 200, 51),
        make_charging_sample(3, 900, 90),
    ]
    peaks = run(charge_session_peaks, charge_sessions=sessions, telemetry=telemetry)
    metric_cols = (
        "sample_cnt",
        "over_temp_cnt",
        "over_current_cnt",
        "max_charging_power",
        "max_temp_during_charge",
    )
    assert values(peaks, "session_id", *metric_cols) == [
        ("busy", 2, 1, 1, 80.4, 51.0),
        ("silent", 0, 0, 0, None, None),
    ]


PILE_TABLES = {
    "charge_piles": [
        {
            "pile_id": "P1",
            "station_id": "S1",
            "connector_type": connector_type,
            "dt": day(day_number),
        }
        for day_number, connector_type in ((0, 2), (1, 1), (70, 2))
    ],
    "charge_stations": [
        {"station_id": "S1", "operator_id": "1001", "dt": day(day_number)}
        for day_number in (0, 1, 70)
    ],
}


def test_stop_reason_shares_use_finished_sessions_per_pile_type(run):
    outcomes = [
        ("P1", 2, "FULL"),
        ("P1", 4, "FULL"),
        ("P1", 2, "FULL"),
        ("P1", 3, "FAULT"),
    ]
    outcomes += [("P1", 1, None), ("P9", 2, None)]
    sessions = [
        make_log_row(
            1,
            session_id=str(index),
            pile_id=pile_id,
            session_status=status,
            stop_reason=reason,
            end_soc=100 * index,
        )
        for index, (pile_id, status, reason) in enumerate(outcomes)
    ]
    stop_reasons = run(
        analyses.charging_stop_reasons, charge_sessions=sessions, **PILE_TABLES
    )
    metric_cols = ("session_cnt", "abnormal_cnt", "avg_end_soc", "session_share")
    assert values(stop_reasons, "pile_type", "stop_reason", *metric_cols) == [
        ("DC", "FAULT", 1, 1, 30.0, 25.0),
        ("DC", "FULL", 3, 0, 10.0, 75.0),
        ("Unknown", "Unknown", 1, 0, 50.0, 100.0),
    ]


def test_pile_incidents_are_deduplicated_and_use_latest_snapshot(run):
    event_specs = [
        (1, "PLUG_IN"),
        (2, "PLUG_IN"),
        (2, "OVER_TEMP"),
        (2, "OVER_TEMP"),
        (3, "PULL_OUT"),
    ]
    event_specs += [(40, None), (41, "plug_in")]
    events = [
        make_log_row(
            1,
            pile_id="P1",
            vin=VIN,
            event_time=make_timestamp(day_number),
            event_type=event_type,
        )
        for day_number, event_type in event_specs
    ]
    monthly_incidents = run(
        analyses.pile_incidents_monthly, charge_events=events, **PILE_TABLES
    )
    metric_cols = (
        "plug_in_cnt",
        "incident_cnt",
        "over_temp_cnt",
        "other_cnt",
        "incidents_per_100_plug_ins",
    )
    assert values(monthly_incidents, "month_start", "pile_type", *metric_cols) == [
        (date(2024, 3, 1), "DC", 2, 1, 1, 0, 50.0),
        (date(2024, 4, 1), "DC", 0, 2, 0, 2, None),
    ]


def test_connector_temperature_uses_exclusive_threshold_and_counts_samples_once(run):
    def make_track_log(hour, connector_temp, cell_temp, status=1):
        payload = {
            "vehicle": {"charge_status": status},
            "charging": {"chg_temp": connector_temp},
        }
        payload["temps"] = [{"probe_list": [cell_temp]}]
        return make_log_line(
            "vehicle_track",
            {
                "common": {
                    "vin": VIN,
                    "collect_time": to_epoch_millis(make_timestamp(1, hour)),
                },
                **payload,
            },
        )

    lines = [
        make_track_log(1, 50, 50),
        make_track_log(2, 56, 51),
        make_track_log(3, 56, 20),
        make_track_log(4, 30, 52),
    ]
    lines += [make_track_log(5, 99, 99), make_track_log(5, 99, 99, status=3)]
    assert values(run(analyses.connector_temperature_daily, log_lines=lines)) == [
        (VIN, "Unknown", day(1), 4, 56.0, 48.0, make_timestamp(1, 2), 52.0, 2, 2, 3)
    ]


def test_accidents_are_counted_once_per_region_grain(run):
    bounding_box = {"min_lat": 0.0, "max_lat": 1.0, "min_lon": 0.0, "max_lon": 1.0}
    regions = [
        {"region_id": "910000", "region_name": "North", "region_level": 1},
        {
            "region_id": "910100",
            "region_name": "Lakeside",
            "region_level": 2,
            "parent_id": "910000",
            **bounding_box,
        },
    ]
    accident_fields = {"accident_time": "2024-03-01 10:00:00", "casualties": 2}
    accidents = [
        change(
            "accident_report",
            make_timestamp(1),
            1,
            report_id=location,
            location=location,
            **accident_fields,
        )
        for location in ("0.5,0.5", "Mill Road")
    ]
    accidents_by_region = run(
        analyses.accidents_by_place, change_log=accidents, admin_regions=regions
    )
    assert set(values(accidents_by_region, "accident_month")) == {"2024-03"}
    assert values(
        accidents_by_region, "grain", "region_name", "accident_cnt", "casualty_cnt"
    ) == [
        ("CITY", None, 1, 2),
        ("CITY", "Lakeside", 1, 2),
        ("DISTRICT", None, 2, 4),
        ("PROVINCE", None, 1, 2),
        ("PROVINCE", "North", 1, 2),
    ]


def test_motor_temperature_is_compared_with_coolest_motor_in_vehicle(run):
    def make_motors(*readings):
        return [
            {
                "motor_seq": seq,
                "motor_temp": 40.0 + celsius,
                "motor_torque": 10.0 * torque,
            }
            for seq, (celsius, torque) in enumerate(readings, 1)
        ]

    telemetry = [
        make_telemetry_row(
            make_timestamp(1, 1), motors=make_motors((60, 100), (70, 5))
        ),
        make_telemetry_row(
            make_timestamp(1, 2), motors=make_motors((62, -20), (90, 9))
        ),
    ]
    daily_load = run(analyses.motor_load_daily, telemetry=telemetry)
    assert values(
        daily_load,
        "motor_seq",
        "max_torque",
        "braking_share",
        "max_motor_temp",
        "temp_above_coolest",
    ) == [(1, 100.0, 50.0, 62.0, 0.0), (2, 9.0, 0.0, 90.0, 19.0)]


def test_events_are_attributed_to_firmware_version_of_last_login(run):
    def make_event_log(hour, event_type, vin=VIN, **fields):
        return make_log_line(
            "sys_event",
            {
                "common": {"vin": vin, "ts": to_epoch_millis(make_timestamp(1, hour))},
                "event_type": event_type,
                **fields,
            },
        )

    lines = [
        make_event_log(1, "LOGIN", login={"soft_ver": "1.0"}),
        make_event_log(2, "ERROR"),
    ]
    lines += [
        make_event_log(3, "LOGOUT", logout={"duration": 120}),
        make_event_log(4, "LOGIN"),
    ]
    lines += [
        make_event_log(90, "LOGIN", login={"soft_ver": "2.0"}),
        make_event_log(2, "ERROR", OTHER_VIN),
    ]
    assert values(run(analyses.firmware_stability, log_lines=lines)) == [
        ("1.0", 1, 2, 1, 1, 50.0, 2.0),
        ("2.0", 1, 1, 0, 0, 0.0, None),
        ("Unknown", 1, 0, 0, 1, None, None),
    ]
