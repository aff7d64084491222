"""Tests that incremental nightly loads match a full build despite failures, restarts and reruns."""

from __future__ import annotations

import shutil

import pytest
from tests.tables import day, values
from voltwarden.days import DayRange, yesterday
from voltwarden.facts.charging import SESSIONS
from voltwarden.facts.driving import RUNNING
from voltwarden.operators.versions import latest
from voltwarden.plans import nightly
from voltwarden.plans.fact_loads import FACT_LOADS, LINKED_FACT_LOADS
from voltwarden.plans.journal import Journal
from voltwarden.plans.refreshes import SUMMARIES, build_daily_safety_report
from voltwarden.sources.warehouse import Warehouse
from voltwarden.summaries.driving import RUNNING_DAILY, SAFETY_DAILY

FACTS = [*FACT_LOADS, *LINKED_FACT_LOADS]


def _simulate_restart(warehouse: Warehouse) -> Warehouse:
    """Reopen the warehouse under a new database name to simulate a new process without a metastore."""
    return nightly.create_tables(
        Warehouse(warehouse.spark, warehouse.root, f"{warehouse.database}_again")
    )


def test_day_range_defaults_to_yesterday():
    assert DayRange.of(None) == DayRange(yesterday(), yesterday())


def test_journal_persists_affected_days_until_run_is_closed(spark):
    warehouse = Warehouse.scratch(spark)
    interrupted_journal = Journal(warehouse)
    initial_range = interrupted_journal.begin(DayRange.of(day(5)))
    interrupted_journal.note("fact", [day(2), None])
    interrupted_journal.finish("fact", initial_range)

    resumed_journal = Journal(warehouse)
    combined_range = resumed_journal.begin(DayRange.of(day(6)))
    assert combined_range == DayRange(day(5), day(6))
    assert resumed_journal.touched("fact") == {day(2)}
    assert resumed_journal.is_finished(
        "fact", initial_range
    ) and not resumed_journal.is_finished("fact", combined_range)
    resumed_journal.close()

    rerun_journal = Journal(warehouse)
    assert rerun_journal.begin(DayRange.of(day(4))) == DayRange(day(4), day(6))
    assert rerun_journal.touched("fact") == set()
