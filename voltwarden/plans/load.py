"""Context shared by all steps of a warehouse load."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field
from datetime import UTC, datetime
from threading import RLock
from typing import TypeVar

from voltwarden.days import DayRange
from voltwarden.plans.journal import Journal
from voltwarden.sources.inputs import RawInputs
from voltwarden.sources.warehouse import Warehouse

Result = TypeVar("Result")


@dataclass(frozen=True)
class Load:
    """Context for one batch that loads the data that arrived on ``days`` into a warehouse.

    Set ``shares_samples`` when loading several telemetry fact tables, so the telemetry is deduplicated only once.
    """

    warehouse: Warehouse
    raw: RawInputs
    days: DayRange
    journal: Journal
    started_at: datetime
    shares_samples: bool = False
    _shared: dict = field(default_factory=dict, repr=False)
    _lock: RLock = field(default_factory=RLock, repr=False)

    @classmethod
    def begin(
        cls,
        warehouse: Warehouse,
        raw: RawInputs,
        days: DayRange,
        shares_samples: bool = False,
    ) -> Load:
        """Open the journal and start a load. The journal may extend ``days`` to cover unfinished or later loads."""
        journal = Journal(warehouse)
        return cls(
            warehouse,
            raw,
            journal.begin(days),
            journal,
            datetime.now(UTC),
            shares_samples,
        )

    def once(self, compute: Callable[[Load], Result]) -> Result:
        """Return the result of ``compute``, memoized per load. With concurrent steps, only the first caller runs it."""
        with self._lock:
            if compute not in self._shared:
                self._shared[compute] = compute(self)
            return self._shared[compute]

    @property
    def arrivals(self) -> RawInputs:
        """The raw rows that arrived within this load's date range."""
        return self.raw.arrived(self.days)

    @property
    def known(self) -> RawInputs:
        """All raw rows that arrived on or before this load's last day."""
        return self.raw.through(self.days.last)
