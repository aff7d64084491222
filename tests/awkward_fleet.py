"""Generate a small fleet dataset of edge cases. All data, including names and malformed text, is synthetic.

Values are sampled from small pools around each threshold, so ties, nulls and boundary cases are common. Records
arrive late, early and out of order, and their VIN or date can change between versions.
"""

from __future__ import annotations

import json
import random
from datetime import UTC, datetime, timedelta

from tests.tables import (
    make_timestamp,
    change,
    day,
    make_log_line,
    make_log_row,
    make_telemetry_row,
)

ARRIVAL_DAYS = range(-1, 5)
FAILED_EXTRACT_DAY = 1

REGISTERED = [f"TESTVIN000000000{number}" for number in range(4)]
VINS = [
    *REGISTERED,
    *REGISTERED,
    REGISTERED[0].lower(),
    "TESTVIN9999999999",
    "SHORT",
    None,
]
USERS = ["U1", "U2", "U3", "U4"]
STATIONS = ["S1", "S2", "S3"]
FAULTS = ["0x1A05", "0x1A06", "0x2B01", "0x3C01", "0x4D01"]
RISK_TYPES = [
    "HARD_BRAKE",
    "HARD_ACCEL",
    "RAPID_ACCEL",
    "SHARP_TURN",
    "SPEEDING",
    "FATIGUE",
    "NO_SEATBELT",
    "lane",
]
METRICS = [
    "speed",
    "soc",
    "total_voltage",
    "abs_current",
    "max_temp",
    "temp_diff",
    "voltage_diff",
    "tyres",
]
THRESHOLDS = [120.0, 50.0, 350.5, 200.0, 60.0, 15.0, 0.15, 1.0]

REGIONS = [
    ("910000", "North", 1, None, 0.0, 2.0, 0.0, 2.0),
    ("910100", "Lakeside", 2, "910000", 0.0, 0.3, 0.0, 1.0),
    ("910101", "Harbour", 3, "910100", 0.28, 0.29, 0.0, 0.58),
    ("910102", None, 3, "910100", 0.28, 0.3, 0.57, 1.0),
    ("910200", None, 2, "910000", None, None, None, None),
    ("920000", "South", 1, None, -1.0, 0.0, -1.0, 1.0),
    ("930101", "Orphan", 3, "930100", 0.3, 0.31, 0.0, 1.0),
    ("940000", "Unranked", None, None, -90.0, 90.0, -180.0, 180.0),
]


class _FleetGenerator(random.Random):
    def pick(self, *pool):
        return self.choice(pool)

    def maybe(self, *pool):
        return None if self.random() < 0.12 else self.choice(pool)

    def moment(self) -> datetime:
        """Return an event time near midnight or an hour boundary, usually on an arrival day, else a year earlier."""
        day_offset = self.pick(*ARRIVAL_DAYS, *ARRIVAL_DAYS, -361, -362)
        return make_timestamp(
            day_offset,
            self.pick(0, 0, 9, 23),
            self.pick(-5, 0, 10, 58),
            self.pick(0, 0, 0.5, 59),
        )

    def arrival(self, event_time: datetime) -> datetime:
        """Return an arrival time that is usually on time, but may be days late, or early due to sender clock skew."""
        delay = timedelta(days=self.pick(0, 0, 0, 0, 1, 3, -1), seconds=self.pick(0, 1))
        arrival_time = event_time + delay
        in_range = (
            make_timestamp(ARRIVAL_DAYS[0])
            <= arrival_time
            < make_timestamp(ARRIVAL_DAYS[-1] + 1)
        )
        return (
            arrival_time if in_range else make_timestamp(self.choice(ARRIVAL_DAYS), 12)
        )

    def after(self, start: datetime, *seconds: float) -> datetime | None:
        return self.maybe(*(start + timedelta(seconds=offset) for offset in seconds))

    def position(self) -> dict:
        lat = self.maybe(
            280_000, 289_999, 290_000, 300_000, 320_000, -10_000, -1, 0, 90_000_001
        )
        return {
            "lat": lat,
            "lon": self.maybe(560_000, 570_000, 570_000, 580_000, 0, 180_000_001),
        }

    def readings(self, base: int, *deltas: int) -> list | None:
        return self.maybe(
            [],
            *(
                [
                    self.pick(*[base + delta for delta in deltas] * 6, None)
                    for _ in range(n)
                ]
                for n in (2, 4, 4)
            ),
        )

    def motor(self) -> dict:
        metrics = {
            "motor_speed": 900,
            "motor_torque": self.maybe(55.0, -20.0),
            "motor_temp": self.maybe(90.0, 101.0),
        }
        return {"motor_seq": self.maybe(1, 2), **metrics}

    def measures(self, odometer: int, cruise_speed: float) -> dict:
        return {
            "vehicle_status": self.pick(1, 1, 1, 1, 1, 2, None),
            "charge_status": self.maybe(1, 1, 2, 3, 4),
            "run_mode": self.maybe(1, 2, 3),
            "speed": self.pick(
                *[cruise_speed] * 9, 0.0, 60.0, 80.0, 120.0, 120.05, None
            ),
            "odometer": self.maybe(odometer),
            "total_voltage": self.maybe(3505, 3506),
            "total_current": self.maybe(8000, 7999, 10_000, 12_001),
            "pack_voltage": self.maybe(3400, 3600),
            "soc": self.maybe(0, 500, 501),
            "soh": self.maybe(0, 949, 950, 1000),
            "motors": self.maybe([], [None], [self.motor(), self.motor()]),
            "gps_status": self.maybe(0, 0, 1),
            "cell_volt_list": self.readings(3600, 0, 50, 100, 101),
            "probe_temp_list": self.readings(85, 0, 5, 6, 10, 11),
            "max_voltage_value": self.maybe(3750, 3751, 3760, 3770),
            "min_voltage_value": self.maybe(3600),
            "max_temp_value": self.maybe(95, 100, 101),
            "min_temp_value": self.maybe(84, 85, 90),
            "alarm_level": self.maybe(0, 1, 2, 3),
            "fault_codes": self.maybe(
                [], [], self.choices([*FAULTS, "0x1a05", None], k=3)
            ),
            "charger_id": self.maybe("P1"),
            "station_id": self.maybe(*STATIONS),
            **self.position(),
        }

    def telemetry(self):
        for invalid_time in (
            datetime.min.replace(tzinfo=UTC),
            datetime.max.replace(tzinfo=UTC),
        ):
            yield make_telemetry_row(
                invalid_time, make_timestamp(ARRIVAL_DAYS[2]), speed=130.0
            )
        for _ in range(70):
            vin = self.choice(VINS)
            time = self.moment()
            odometer = 1000
            speed = self.pick(60.0, 140.0)
            for _ in range(self.randrange(1, 16)):
                time += timedelta(
                    seconds=self.pick(
                        10, 10, 10, 30, 30, 30, 30, 30.001, 60, 60.001, 1800, 1800.001
                    )
                )
                odometer += self.pick(0, 3, 3, -3)
                for _ in range(self.pick(1, 1, 1, 2)):
                    row = make_telemetry_row(
                        self.pick(*[time] * 30, None),
                        self.arrival(time),
                        vin=vin,
                        **self.measures(odometer, speed),
                    )
                    yield from [row] * self.pick(1, 1, 1, 2)

    def risk_events(self):
        for _ in range(300):
            vin = self.choice(VINS)
            time = self.maybe(self.moment())
            risk_type = self.maybe(*RISK_TYPES)
            for _ in range(self.pick(1, 1, 2)):
                speeds = {
                    name: self.maybe(0.0, 35.5, 90.0)
                    for name in ("start_speed", "end_speed", "max_speed")
                }
                event = {
                    "vin": vin,
                    "event_time": time,
                    "risk_type": risk_type,
                    "user_id": self.maybe(*USERS, "U9"),
                }
                metrics = {
                    "g_value": self.maybe(0.39, 0.4, 0.6),
                    "duration": self.maybe(0, 3, -2),
                }
                yield make_log_row(
                    self.choice(ARRIVAL_DAYS),
                    **event,
                    **metrics,
                    **speeds,
                    **self.position(),
                )

    def charge_sessions(self):
        for _ in range(130):
            plug_in_time = self.moment()
            yield make_log_row(
                self.choice(ARRIVAL_DAYS),
                session_id=self.maybe(f"C{self.randrange(60)}"),
                vin=self.choice(VINS),
                station_id=self.maybe(*STATIONS, "S9"),
                pile_id=self.maybe("P1", "P2", "P9"),
                stop_reason=self.maybe("FULL", "FAULT"),
                plug_in_time=self.maybe(plug_in_time),
                start_charge_time=self.after(plug_in_time, 0, 119.5, -90_000),
                end_charge_time=self.after(plug_in_time, 0, 1800, 1800, 7200, 200_000),
                pull_out_time=self.after(
                    plug_in_time, -60, 0, 40, 120, 600, 7200, 200_000
                ),
                start_soc=self.maybe(101, 300),
                end_soc=self.maybe(300, 999),
                charged_energy=self.maybe(0, 2500, 2500, 2501),
                charged_amount=self.maybe(0, 1999),
                session_status=self.maybe(1, 2, 3, 4, 9),
            )

    def workorder(self, start: datetime) -> dict:
        return {
            "workorder_id": self.maybe(f"W{self.randrange(40)}"),
            "create_time": self.maybe(start, start, str(int(start.timestamp())), "n/a"),
            "alarm_trigger_time": self.after(start, -300, -301, -20, 5),
            "rescue_arrive_time": self.after(start, 1800, 1801),
            "close_time": self.after(start, -90_000, 60, 86_399, 86_400, 700_000),
            "priority": self.maybe("HIGH", "high"),
            "handle_result": self.maybe("FALSE_ALARM", "REMOTE", "ONSITE", "TOW"),
            "rescue_team_id": self.maybe("T1", "Unknown"),
            "feedback_score": self.maybe(3, 4, "5", "n/a"),
            "is_resolved": self.maybe(0, 1, "1"),
            "lat": self.maybe(0.29, "0.29", "n/a"),
        }

    def complaint(self, start: datetime) -> dict:
        return {
            "complaint_id": self.maybe(f"K{self.randrange(40)}", 7),
            "submit_time": self.maybe(start),
            "accept_time": self.after(start, 7200, 7201),
            "close_time": self.after(
                start, -90_000, 172_800, 172_801, 604_799, 604_800
            ),
            "complaint_type": self.maybe(
                "BRAKE_FAIL", "FIRE", "NOISE", "BATTERY_DECAY", "fire"
            ),
            "severity_level": self.maybe("HIGH", "MEDIUM", "LOW"),
            "province": self.maybe("North", "Unknown", ""),
            "description": self.maybe("brakes squeal when cold", "电池 衰减 很快", ""),
            "compensation_amount": self.maybe(0, -100, 12_345, "50"),
            "user_satisfaction": self.maybe(3, 4, "n/a"),
            "is_quality_issue": self.maybe(0, 1),
            "is_escalated": self.maybe(0, "1"),
        }

    def time_text(self, timestamp: datetime) -> str | None:
        return self.maybe(
            *[f"{timestamp:%Y-%m-%d %H:%M:%S}"] * 8,
            "2024-02-30 10:00:00",
            "2024-03-01",
            "",
        )

    def accident(self, start: datetime) -> dict:
        return {
            "report_id": self.maybe(f"A{self.randrange(40)}"),
            "accident_time": self.time_text(
                start + timedelta(seconds=self.pick(-110, 0, 310))
            ),
            "location": self.maybe(
                "0.57,0.29", "-0.001,-1", "0.57, 0.29", "1e1,2", "Mill Road"
            ),
            "accident_level": self.maybe("MINOR", "MAJOR", "major"),
            "is_fire": self.maybe(0, 1, "1"),
            "casualties": self.maybe(0, 2, "n/a"),
        }

    def repair(self, start: datetime) -> dict:
        return {
            "order_id": self.maybe(f"R{self.randrange(40)}"),
            "repair_start_time": self.time_text(start),
            "repair_end_time": self.time_text(
                start + timedelta(minutes=self.pick(-30, 100))
            ),
            "repair_parts_list": self.maybe(
                "TYRE", " TYRE,tyre, TYRE ,,PAD", " , ", "Unknown,PAD"
            ),
            "cost": self.maybe(100.0, "33.33", "n/a"),
        }

    def damaged(self, text: str) -> str | None:
        return self.pick(
            *[text] * 60,
            f" {text}\t",
            text[:-1],
            f"{text} x",
            text * 2,
            f"[{text}]",
            "7",
            " \t",
            "",
            None,
        )

    def change_log(self):
        factories = {
            "alarm_handling": self.workorder,
            "safety_complaint": self.complaint,
            "accident_report": self.accident,
            "maintenance_order": self.repair,
            "new table/=%": self.repair,
        }
        for table, factory in [*factories.items()] * 90:
            extra = {
                "vin": self.choice(VINS),
                "origin": self.maybe({"app": "x"}, [1], True, 1.5, '{"a": "b"}'),
            }
            op = self.pick(
                "insert", "update", "update", "update", "delete", "bootstrap-insert"
            )
            row = change(
                table,
                make_timestamp(self.pick(0, 1, 1, 15, 40)),
                self.choice(ARRIVAL_DAYS),
                op,
                **factory(self.moment()),
                **extra,
            )
            yield {**row, "payload": self.damaged(row["payload"])}

    def log_record(self, topic: str, epoch_ms: int | str | None) -> dict:
        vin = self.choice(VINS)
        geo = self.maybe(
            {
                "lat": 0.29,
                "lon": self.maybe(0.57, "n/a"),
                "city": self.maybe("Lakeside"),
            }
        )
        if topic == "vehicle_track":
            cells = [
                {
                    "sys_seq": self.maybe(1, 2),
                    "vol_list": self.maybe([], [3.6 + n, None], [3.7, "n/a"]),
                }
                for n in range(3)
            ]
            state = {"speed": self.maybe(10, "n/a"), "soc": 50.5}
            sections = {
                "vehicle": state,
                "cells": self.maybe(cells),
                "motors": self.maybe([], [{"rpm": 9}]),
                "location": geo,
            }
            return {"common": {"vin": vin, "collect_time": epoch_ms}, **sections}
        if topic == "sys_event":
            logout = self.maybe(
                {"duration": self.maybe(-5, 0, 300, 900, 3600, 200_000, "n/a")}
            )
            event_type = self.pick("LOGIN", "LOGOUT", "LOGOUT", "ERROR", "login")
            login = self.maybe({"soft_ver": self.maybe("1.0", "2.0")})
            return {
                "common": {"vin": vin, "ts": epoch_ms},
                "event_type": event_type,
                "login": login,
                "logout": logout,
            }
        if topic == "safety_risk":
            metrics = {
                "g_value": self.maybe(0.5, "n/a"),
                "duration_ms": self.maybe(1500),
            }
            return {
                "vin": vin,
                "event_time": epoch_ms,
                "risk_type": self.maybe(*RISK_TYPES),
                "metrics": metrics,
            }
        if topic == "charging_session":
            return {
                "start_time": epoch_ms,
                "end_time": int(self.moment().timestamp() * 1000),
                "stop_reason": self.maybe(1, 3, 4, 5),
            }
        feedback = {
            "content": self.maybe(' "very"\nloud 🔋 '),
            "feedback_type": self.maybe("FAULT", "fault"),
        }
        sender = {"user_id": self.maybe(*USERS), "vin": vin, "geo_info": geo}
        return {
            **sender,
            **feedback,
            "submit_time": epoch_ms,
            "media_urls": self.maybe([], ["a", "a", None]),
        }

    def log_lines(self):
        for topic in [
            "vehicle_track",
            *["sys_event"] * 5,
            "safety_risk",
            "charging_session",
            "app_feedback",
            "",
            "App/x",
        ] * 30:
            time = self.moment()
            record = self.log_record(
                topic, self.maybe(*[int(time.timestamp() * 1000)] * 9, "n/a")
            )
            for _ in range(self.pick(1, 1, 2)):
                yield make_log_line(
                    topic,
                    self.damaged(json.dumps(record, ensure_ascii=False)),
                    self.arrival(time),
                )

    def charge_events(self):
        for _ in range(200):
            time = self.moment()
            event_type = self.maybe(
                *["PLUG_IN"] * 5, "PULL_OUT", "PULL_OUT", "OVER_TEMP", "plug_in"
            )
            charger = {
                "pile_id": self.maybe("P1", "P2", "P9", "Unknown"),
                "station_id": self.maybe(*STATIONS),
            }
            event = {
                "vin": self.choice(VINS),
                "event_time": self.maybe(time),
                "event_type": event_type,
                **charger,
            }
            for _ in range(self.pick(1, 1, 2)):
                yield {**make_log_row(0, **event), "dt": self.arrival(time).date()}

    def charging_lines(self):
        for _ in range(150):
            time, vin = self.moment(), self.choice(VINS)
            epoch_ms = int(time.timestamp() * 1000)
            arrival_time = self.arrival(time)
            track = {
                "common": {
                    "vin": vin,
                    "collect_time": epoch_ms,
                    "receive_time": int(arrival_time.timestamp() * 1000),
                },
                "vehicle": {"status": 1, "charge_status": self.maybe(1, 1, 2, 3)},
                "temps": self.maybe([{"probe_list": [20, self.maybe(50, 51)]}]),
                "charging": {"chg_temp": self.maybe(30.5, 50, 50.5)},
            }
            yield make_log_line("vehicle_track", track, arrival_time)
            if self.random() < 0.3:
                times = {"start_time": epoch_ms, "end_time": epoch_ms + 10**8}
                session = {"vin": vin, "session_id": f"X{vin}{epoch_ms}", **times}
                yield make_log_line("charging_session", session, self.arrival(time))

    def snapshots(
        self, id_column: str, ids: list[str], days: list[int], **pools: tuple
    ):
        """Yield daily snapshot rows with slowly changing attributes, occasionally omitting a row."""
        for key in ids:
            row = {name: self.maybe(*pool) for name, pool in pools.items()}
            for day_offset in days:
                row = {
                    name: self.maybe(*pools[name]) if self.random() < 0.2 else value
                    for name, value in row.items()
                }
                if self.random() < 0.85:
                    yield {id_column: key, "dt": day(day_offset), **row}

    def masters(self) -> dict[str, list[dict]]:
        days = [
            day_offset
            for day_offset in ARRIVAL_DAYS
            if day_offset != FAILED_EXTRACT_DAY
        ]
        districts = ("910101", "910200", "920000", "9")
        dates = ("2023-01-01", "2023-06-01")

        def nest_rows(
            kind: str, struct_column: str, id_column: str, rows
        ) -> list[dict]:
            return [
                {
                    **{name: row.get(name) for name in (id_column, "dt", "vin")},
                    "kind": kind,
                    struct_column: row,
                }
                for row in rows
            ]

        def make_links(kind: str, struct_column: str, **pools: tuple) -> list[dict]:
            ids = [f"L{number}" for number in range(7)]
            return nest_rows(
                kind,
                struct_column,
                "link_id",
                self.snapshots("link_id", ids, days, vin=REGISTERED, **pools),
            )

        def make_code_book(
            kind: str, struct_column: str, codes: list[str], **pools: tuple
        ) -> list[dict]:
            return nest_rows(
                kind,
                struct_column,
                "code",
                self.snapshots("code", codes, list(ARRIVAL_DAYS), **pools),
            )

        times = (
            "2024-02-01 10:00:00",
            "2024-02-01 10:00:00 ",
            "2024-03-02 08:00:00",
            "",
        )
        vehicle = dict(
            plate_no=("", "京A 1", "京a 1"),
            color=("red", " "),
            region_code=districts,
            model_id=("M1", "M2", "M9"),
        )
        user = dict(
            user_name=("", "A", "𠮷田", " Al"),
            gender=(0, 1, 2),
            age=(-5, 17, 18, 20, 26, 31, 41, 61),
        )
        registration = dict(
            license_level=("C1", "Unknown"),
            register_city=("", "Lakeside"),
            phone_no=("", "1", "00000000000"),
        )
        station = dict(
            station_name=("Quay", "Mill"),
            operator_id=("1001", "1002", "7"),
            lat=(0.0001, -2.5),
            lon=(120.0,),
        )
        pile = dict(
            station_id=(*STATIONS, "S9"), connector_type=(1, 2, 3), status=(1, 3)
        )
        pack = dict(
            supplier_id=("V1", "V9"),
            cell_model=("LFP-NCM", "NCM1", "lfp"),
            cell_count=(96, 108),
        )
        return {
            "vehicle_master": [
                *self.snapshots(
                    "vin",
                    REGISTERED,
                    days,
                    create_time=times,
                    update_time=times,
                    **vehicle,
                )
            ],
            "user_master": [
                *self.snapshots(
                    "user_id",
                    USERS,
                    days,
                    id_no=("123", "0" * 18),
                    **user,
                    **registration,
                )
            ],
            "charge_stations": [
                *self.snapshots(
                    "station_id",
                    STATIONS,
                    days,
                    pile_count=(0, 2),
                    region_code=districts,
                    **station,
                )
            ],
            "charge_piles": [
                *self.snapshots("pile_id", ["P1", "P2", "P3", "P4"], days, **pile)
            ],
            "vehicle_links": [
                *make_links(
                    "OWNER",
                    "owner_rel",
                    user_id=USERS,
                    relation_type=(1, 1, 2),
                    is_valid=(1, 1, 0),
                    bind_time=dates,
                ),
                *make_links(
                    "SIM", "sim_card", sim_operator=("A", "B"), active_date=dates
                ),
                *make_links(
                    "PACK",
                    "battery_pack",
                    production_batch=("20231399-A", "B-7", "２０２３０１０１"),
                    **pack,
                ),
                *make_links("MOTOR", "motor", supplier_id=("V1", "Unknown")),
                *make_links("pack", "battery_pack", **pack),
            ],
            "code_books": [
                *make_code_book(
                    "MODEL",
                    "vehicle_model",
                    ["M1", "M2"],
                    model_name=("Swift", "Unknown"),
                    battery_type=("LFP", "NCM"),
                ),
                *make_code_book(
                    "SUPPLIER", "supplier_info", ["V1"], supplier_name=("Cellworks",)
                ),
                *make_code_book(
                    "FAULT",
                    "fault",
                    FAULTS,
                    system_module=("BMS", "BMS", "MCU", "VCU", "X"),
                    is_safety_related=(0, 1),
                ),
                *(
                    row
                    for metric, limit in zip(METRICS, THRESHOLDS)
                    for row in make_code_book(
                        "RULE",
                        "alarm_rule",
                        [metric],
                        metric_name=[metric],
                        threshold_value=[limit],
                        enable_status=[1],
                    )
                ),
            ],
        }


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every raw table. The values are deterministic for a given seed."""
    generator = _FleetGenerator(seed)
    region_columns = (
        "region_id",
        "region_name",
        "region_level",
        "parent_id",
        "min_lat",
        "max_lat",
        "min_lon",
        "max_lon",
    )
    tables = {
        "telemetry": list(generator.telemetry()),
        "risk_events": list(generator.risk_events()),
        "charge_sessions": list(generator.charge_sessions()),
        "change_log": list(generator.change_log()),
        "log_lines": list(generator.log_lines()),
        "admin_regions": [dict(zip(region_columns, region)) for region in REGIONS],
        **generator.masters(),
        "charge_events": list(generator.charge_events()),
    }
    tables["log_lines"] += generator.charging_lines()
    return tables
