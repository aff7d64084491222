"""Build individual tables from a folder of raw inputs, outside the nightly run."""

from __future__ import annotations

from collections.abc import Callable

from voltwarden.days import DayRange
from voltwarden.plans.load import Load
from voltwarden.sources.inputs import RawInputs
from voltwarden.sources.warehouse import Warehouse


def run_steps(
    warehouse: Warehouse,
    raw: RawInputs,
    days: DayRange | None,
    *steps: Callable[[Load], None],
) -> None:
    """Run the given steps as one complete load of ``days`` (default: yesterday)."""
    load = Load.begin(warehouse, raw, DayRange.of(days))
    for step in steps:
        step(load)
    load.journal.close()


def backfill_and_merge(
    warehouse: Warehouse,
    raw: RawInputs,
    days: DayRange | None,
    *steps: Callable[[Load], None],
) -> None:
    """Backfill all but the last of ``days`` in one batch, then merge the last day incrementally, as in a nightly run."""
    for batch_days in days.split_at(days.last) if days else []:
        run_steps(warehouse, raw, batch_days, *steps)
