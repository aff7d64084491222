"""Incrementally merge the new records of a load into each fact table, partitioned by event date."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit

from voltwarden.days import Days, collect_distinct_days
from voltwarden.dimensions.vehicles import VEHICLES, with_vehicle
from voltwarden.facts import alarms, battery, cases, charging, driving
from voltwarden.facts.samples import SAMPLE_KEY, deduplicate_reports
from voltwarden.functions.columns import alias_columns, all_not_null
from voltwarden.functions.times import utc_day
from voltwarden.operators.combine import union_by_name
from voltwarden.operators.skew import Salting, find_hot_keys
from voltwarden.operators.versions import (
    REMOVED_COLUMN,
    latest,
    split_duplicate_candidates,
)
from voltwarden.plans.load import Load
from voltwarden.plans.merging import merge_into
from voltwarden.session import materialize, stash
from voltwarden.sources.conversion import with_charger
from voltwarden.sources.warehouse import Table, TableSpec

DaySpan = tuple[Column, Column]


def load_running(load: Load) -> None:
    """Merge newly arrived samples into the running fact table."""
    spec = driving.RUNNING
    _merge_fact(
        load,
        spec,
        driving.running_samples(load.once(_deduplicate_telemetry)),
        _build_telemetry_salting(load, spec),
    )


def load_behavior(load: Load) -> None:
    """Merge new and updated risk events."""
    spec = driving.BEHAVIOR
    events = load.arrivals["risk_events"]
    _merge_fact(
        load, spec, driving.build_behavior_events(events), _build_salting(spec, events)
    )


def load_cells(load: Load) -> None:
    """Merge newly arrived cell readings."""
    spec = battery.CELLS
    salting = _build_telemetry_salting(load, battery.CELLS)
    reports = load.once(_deduplicate_telemetry)
    if load.raw.telemetry_is_columnar and not load.shares_samples:
        # The full sensor arrays make these rows wide, so even a standalone load shuffles only the few duplicates.
        reports = union_by_name(*_split_unique_and_resent(reports))
    readings = battery.with_pack(
        battery.cell_samples(reports), load.arrivals.master("pack"), salting
    )
    _merge_fact(load, spec, readings, salting)


def load_extremes(load: Load) -> None:
    """Merge newly arrived battery extremes."""
    spec = battery.EXTREMES
    _merge_fact(
        load,
        spec,
        battery.extreme_samples(load.once(_deduplicate_telemetry)),
        _build_telemetry_salting(load, spec),
    )


def load_alarms(load: Load) -> None:
    """Merge newly arrived alarms. A resent report replaces all alarms from its previous version."""
    new_alarms = alarms.with_fault_details(
        alarms.alarm_rows(load.once(_deduplicate_telemetry)),
        load.arrivals.master("fault"),
    )
    _merge_fact(
        load, alarms.ALARMS, new_alarms, _build_telemetry_salting(load, alarms.ALARMS)
    )


def load_sessions(load: Load) -> None:
    """Merge new charging session reports. A session counts toward station occupancy on every day it charges."""
    spec = charging.SESSIONS
    reports = load.arrivals["charge_sessions"]
    sessions = charging.with_station(
        charging.get_current_sessions(reports),
        load.arrivals.master("station"),
        "station_name",
        "lat",
        "lon",
        "province",
        "city",
        salting=_build_salting(spec, reports, "station_id"),
    )
    charging_span = (utc_day("start_charge_time"), utc_day("end_charge_time"))
    _merge_fact(
        load,
        spec,
        sessions,
        _build_salting(spec, reports),
        keys_move=True,
        also_counts_on=charging_span,
    )


def load_monitor(load: Load) -> None:
    """Merge new charging samples and relink existing ones whose sessions changed. Must run after ``load_sessions``."""
    if not load.raw.telemetry_names_charger:
        _load_monitor_from_logs(load)
        return
    samples = charging.charging_samples(load.once(_deduplicate_telemetry))
    _merge_fact(
        load,
        charging.MONITOR,
        charging.with_station(samples, load.arrivals.master("station"), "station_name"),
        _build_telemetry_salting(load, charging.MONITOR),
        link=lambda df: charging.with_session(
            materialize(df), load.warehouse[charging.SESSIONS].read()
        ),
        relink_days=_find_days_to_relink(load),
        also_counts_on=_plug_in_day_span(),
    )


def _load_monitor_from_logs(load: Load) -> None:
    """Load the monitor table when charger IDs must be derived from charging pile events.

    Those events can arrive days late, so all charging samples are persisted in a staging table. Days affected by new
    samples, pile events, sessions or vehicle versions are recomputed from it.
    """
    monitor = load.warehouse[charging.MONITOR]
    staging = load.warehouse[charging.LOGGED_CHARGING]
    _merge_and_record_stale_days(
        load,
        staging,
        charging.charging_samples(
            load.once(_deduplicate_telemetry), needs_charger=False
        ),
    )

    first_event_days = (
        load.arrivals["charge_events"]
        .groupBy("vin")
        .agg(F.min(utc_day("event_time")).alias("since"))
    )
    earliest_day = first_event_days.agg(F.min("since")).first()[0] or date.max
    vehicle_days = (
        staging.read(day for day in staging.days() if day >= earliest_day)
        .select("vin", "collect_date")
        .distinct()
    )
    days = collect_distinct_days(
        vehicle_days.join(first_event_days, "vin").filter("collect_date >= since"),
        "collect_date",
    ).union(
        load.journal.touched(staging.spec.name, monitor.spec.name),
        _find_days_to_relink(load),
        _find_days_with_pending_versions(load, monitor),
    )
    if not days:
        return
    samples = with_charger(staging.read(days), load.known["charge_events"]).filter(
        "charger_id IS NOT NULL"
    )
    samples = materialize(
        charging.with_station(samples, load.known.master("station"), "station_name")
    )
    samples = charging.with_session(samples, load.warehouse[charging.SESSIONS].read())
    _record_stale_days(load, monitor, days, _plug_in_day_span())
    salting = _build_telemetry_salting(load, monitor.spec)
    monitor.replace_days(
        with_vehicle(samples, load.warehouse[VEHICLES].read(), "collect_date", salting),
        days,
    )
    _record_stale_days(load, monitor, days, _plug_in_day_span())


def load_workorders(load: Load) -> None:
    """Merge new changes to work orders."""
    _merge_cases(
        load,
        cases.WORKORDERS,
        cases.get_current_workorders(load.arrivals["change_log"]),
    )


def load_complaints(load: Load) -> None:
    """Merge new changes to complaints."""
    _merge_cases(
        load,
        cases.COMPLAINTS,
        cases.get_current_complaints(load.arrivals["change_log"]),
    )


def load_accidents(load: Load) -> None:
    """Merge new changes to accident reports, after checking them against the stored tombstones."""
    spec = cases.ACCIDENTS
    tombstones = load.warehouse[cases.DELETED_ACCIDENTS]
    changes = materialize(
        cases.get_latest_accident_changes(load.arrivals["change_log"])
    )
    tombstones.replace_days(changes.filter(REMOVED_COLUMN), load.days)
    candidates = union_by_name(
        changes, tombstones.read().join(changes, "report_id", "left_semi")
    )
    _merge_fact(
        load,
        spec,
        latest(candidates, spec.key, spec.version),
        _build_salting(spec, changes),
        keys_move=True,
    )


FACT_LOADS = {
    driving.RUNNING: load_running,
    battery.CELLS: load_cells,
    charging.SESSIONS: load_sessions,
    battery.EXTREMES: load_extremes,
    alarms.ALARMS: load_alarms,
    driving.BEHAVIOR: load_behavior,
    cases.WORKORDERS: load_workorders,
    cases.COMPLAINTS: load_complaints,
    cases.ACCIDENTS: load_accidents,
}

# Fact tables that depend on another fact table.
LINKED_FACT_LOADS = {charging.MONITOR: load_monitor}


def _deduplicate_telemetry(load: Load) -> DataFrame:
    """Return the source telemetry for the fact tables, deduplicated if ``load.shares_samples`` is set.

    For columnar input, only resent reports are shuffled and persisted.
    """
    telemetry = load.arrivals["telemetry"]
    if not load.shares_samples:
        return telemetry
    if not load.raw.telemetry_is_columnar:
        return stash(deduplicate_reports(telemetry))
    unique_df, resent_df = _split_unique_and_resent(telemetry)
    return unique_df.unionByName(stash(resent_df))


def _split_unique_and_resent(telemetry: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split telemetry into reports sent once, which avoid a shuffle, and the latest version of each resent report."""
    unique_df, duplicate_candidates = split_duplicate_candidates(
        telemetry.filter(all_not_null(*SAMPLE_KEY)), SAMPLE_KEY
    )
    return unique_df.withColumn(
        "collect_date", utc_day("collect_time")
    ), deduplicate_reports(duplicate_candidates)


def _find_hot_vins(load: Load) -> tuple:
    return find_hot_keys(load.once(_deduplicate_telemetry), "vin")


def _build_telemetry_salting(load: Load, spec: TableSpec) -> Salting:
    return Salting(load.once(_find_hot_vins), spread_by=spec.key)


def _plug_in_day_span() -> DaySpan:
    return col("plug_in_date"), col("plug_in_date")


def _build_salting(spec: TableSpec, df: DataFrame, key: str = "vin") -> Salting:
    """Build the salting for the skewed values of ``key`` in ``df``."""
    return Salting.of(df, key, *spec.key)


def _merge_cases(load: Load, spec: TableSpec, changes: DataFrame) -> None:
    """Merge service desk cases. Each case also counts toward the day it was closed."""
    parsed_changes = materialize(changes)
    close_day = utc_day("close_time")
    _merge_fact(
        load,
        spec,
        parsed_changes,
        _build_salting(spec, parsed_changes),
        keys_move=True,
        also_counts_on=(close_day, close_day),
    )


def _merge_fact(
    load: Load,
    spec: TableSpec,
    changes: DataFrame,
    salting: Salting,
    *,
    keys_move: bool = False,
    link: Callable[[DataFrame], DataFrame] = lambda df: df,
    relink_days: Iterable[date] = (),
    also_counts_on: DaySpan | None = None,
) -> None:
    """Merge ``changes`` into a fact table, enriched with their vehicle versions and any columns added by ``link``."""
    table = load.warehouse[spec]
    _merge_and_record_stale_days(
        load,
        table,
        changes,
        also_counts_on,
        keys_move=keys_move,
        enrich=lambda df: with_vehicle(
            link(df), load.warehouse[VEHICLES].read(), spec.day, salting
        ),
        revisit=_find_days_with_pending_versions(load, table).union(relink_days),
    )


def _merge_and_record_stale_days(
    load: Load,
    table: Table,
    changes: DataFrame,
    span: DaySpan | None = None,
    **merge_options,
) -> None:
    """Merge ``changes`` and record in the journal which days have stale summaries, for both old and new rows."""
    table_name = table.spec.name
    if not table.days():
        load.journal.note_empty(table_name)
    timestamped_df = changes.withColumn("load_time", lit(load.started_at))
    merge_into(
        table,
        timestamped_df,
        announce=lambda days: _record_stale_days(load, table, days, span),
        **merge_options,
    )
    _record_stale_days(
        load,
        table,
        (
            table.days()
            if load.journal.was_empty(table_name)
            else load.journal.touched(table_name)
        ),
        span,
    )


def _find_days_with_pending_versions(load: Load, table: Table) -> Days:
    """Return the stored days whose vehicle versions are only finalized by this load.

    These partitions exist when clock skew has produced future-dated rows.
    """
    start_day = min({load.days.first, *load.journal.touched(VEHICLES.name)})
    return {day for day in table.days() if day and day >= start_day}


def _record_stale_days(
    load: Load, table: Table, days: Days, span: DaySpan | None
) -> None:
    load.journal.note(
        table.spec.name,
        days | _get_spanned_days(table, days, span) if span and days else days,
    )


def _get_spanned_days(table: Table, days: Days, span: DaySpan) -> Days:
    """Return the span endpoints of the rows stored under ``days``, plus the table's partition days within each span."""
    spans = (
        table.read(days).select(*alias_columns(first=span[0], last=span[1])).dropna()
    )
    endpoints = spans.select(explode(array("first", "last")).alias("day"), "last")
    max_end_by_day = dict(endpoints.groupBy("day").agg(F.max("last")).collect())
    spanned_days = set(max_end_by_day)
    max_end = date.min
    for day in sorted(table.days() - {None} | spanned_days):
        max_end = max(max_end, max_end_by_day.get(day, max_end))
        if day < max_end:
            spanned_days.add(day)
    return spanned_days


def _find_days_to_relink(load: Load) -> Days:
    """Return the days with stored samples that were linked to, or may now match, a session reported in this load."""
    monitor = load.warehouse[charging.MONITOR]
    session_days = load.journal.touched(charging.SESSIONS.name)
    candidate_days = {
        day for day in monitor.days() if session_days and day >= min(session_days)
    }
    if not candidate_days:
        return set()
    reports = load.arrivals["charge_sessions"]
    first_plug_in_days = reports.groupBy("vin").agg(
        F.min(utc_day("plug_in_time")).alias("since")
    )
    links = (
        monitor.read(candidate_days)
        .select("collect_date", "vin", "session_id")
        .distinct()
    )
    stale_links = union_by_name(
        links.join(reports.select("session_id").distinct(), "session_id"),
        links.select("collect_date", "vin")
        .distinct()
        .join(first_plug_in_days, "vin")
        .filter("collect_date >= since"),
    )
    return collect_distinct_days(stale_links, "collect_date")
