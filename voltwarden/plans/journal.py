"""Persist the progress of a warehouse run so that it can be resumed after an interruption."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable
from datetime import date

from voltwarden.days import DayRange
from voltwarden.sources.folders import Folder
from voltwarden.sources.warehouse import Warehouse


class Journal:
    """Track the completed tables and affected days of the current run.

    A run stays open across restarts until it is closed. Loads record their days before overwriting them, as in a
    write-ahead log, so the summaries for those days are refreshed even if the load is interrupted.
    """

    def __init__(self, warehouse: Warehouse) -> None:
        self._folder = Folder(warehouse.spark, f"{warehouse.root}/journal")
        self._run = max(
            (int(name.removeprefix("run-")) for name in self._folder.matching("run-*")),
            default=1,
        )
        self._entries = self._read()
        if not self._entries and self._run > 1:
            self._run -= 1
            self._entries = self._read()

    def begin(self, requested_days: DayRange) -> DayRange:
        """Start a new run or resume the unfinished one, and return the range of arrival days to load.

        The range extends back to the start of an unfinished run and forward to the latest day ever loaded, because
        histories are rebuilt from the first day on and replayed reports must be reconciled with their later versions.
        """
        recorded_ranges = [
            DayRange(*map(date.fromisoformat, entry["loads"]))
            for entry in self._entries
            if "loads" in entry
        ]
        last_day = max(
            [requested_days.last, *(day_range.last for day_range in recorded_ranges)]
        )
        if {"closed": True} in self._entries:
            self._run, self._entries, recorded_ranges = self._run + 1, [], []
        days = DayRange(
            min(
                [
                    requested_days.first,
                    *(day_range.first for day_range in recorded_ranges),
                ]
            ),
            last_day,
        )
        self._add({"loads": [str(days.first), str(days.last)]})
        return days

    def note(self, table_name: str, days: Iterable[date | None]) -> None:
        """Record the days whose summaries may be affected by a change to the table."""
        new_days = set(days) - {None} - self.touched(table_name)
        if new_days:
            self._add({"table": table_name, "days": sorted(map(str, new_days))})

    def touched(self, *table_names: str) -> set[date]:
        """Return the days recorded for any of the given tables in this run."""
        day_lists = [
            entry["days"]
            for entry in self._entries
            if entry.get("table") in table_names
        ]
        return {date.fromisoformat(day) for days in day_lists for day in days}

    def note_empty(self, table_name: str) -> None:
        """Record that the table is about to receive its initial load, whose days are not yet known."""
        self._add({"empty": table_name})

    def was_empty(self, table_name: str) -> bool:
        """Return whether the table started out empty, meaning all of its rows were written in this run."""
        return {"empty": table_name} in self._entries

    def finish(self, table_name: str, days: DayRange) -> None:
        """Mark the table as up to date with the data that arrived on ``days``."""
        self._add({"finished": table_name, "with": str(days)})

    def is_finished(self, table_name: str, days: DayRange) -> bool:
        """Return whether the table is already loaded for ``days`` and can be skipped on restart."""
        return {"finished": table_name, "with": str(days)} in self._entries

    def close(self) -> None:
        """Close the run. The next run starts with an empty journal."""
        self._add({"closed": True})

    def _read(self) -> list[dict]:
        return [
            json.loads(self._folder.read_text(name))
            for name in self._folder.matching(f"run-{self._run}/*.json")
        ]

    def _add(self, entry: dict) -> None:
        self._folder.write_text(
            f"run-{self._run}/{uuid.uuid4().hex}.json", json.dumps(entry)
        )
        self._entries.append(entry)
