"""Processing dates: job date ranges and the sets of date partitions affected by a load."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

# ``None`` represents the partition of rows with a null date.
Days = set[date | None]


def yesterday() -> date:
    """Return the last complete UTC day."""
    return datetime.now(UTC).date() - timedelta(days=1)


@dataclass(frozen=True)
class DayRange:
    """An inclusive date range from ``first`` to ``last``."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.first > self.last:
            raise ValueError(
                f"The range starts on {self.first}, after its end on {self.last}."
            )

    @classmethod
    def of(cls, days: DayRange | date | None) -> DayRange:
        """Normalize a job's date argument: a range, a single day, or ``None`` for yesterday."""
        if isinstance(days, DayRange):
            return days
        day = days or yesterday()
        return cls(day, day)

    def __iter__(self) -> Iterator[date]:
        return (
            self.first + timedelta(days=offset)
            for offset in range((self.last - self.first).days + 1)
        )

    def __contains__(self, day: date | None) -> bool:
        return day is not None and self.first <= day <= self.last

    def __str__(self) -> str:
        return f"{self.first}..{self.last}"

    def split_at(self, day: date) -> list[DayRange]:
        """Split into the range before ``day``, if any, and the range from ``day`` onwards."""
        earlier = (
            [DayRange(self.first, day - timedelta(days=1))] if day > self.first else []
        )
        return [*earlier, DayRange(day, self.last)]


def expand_days(days: Iterable[date], before: int = 0, after: int = 0) -> set[date]:
    """Pad ``days`` with adjacent dates, bounded by ``date.min`` and ``date.max``, which faulty clocks do report."""
    ordinals = {
        day.toordinal() + offset for day in days for offset in range(-before, after + 1)
    }
    return {
        date.fromordinal(ordinal)
        for ordinal in ordinals
        if 1 <= ordinal <= date.max.toordinal()
    }


def build_day_filter(column: str, days: Iterable[date | None]) -> Column:
    """Build a predicate matching ``days`` on the untransformed column, so Spark can prune partitions."""
    days = set(days)
    date_literals = ", ".join(f"DATE'{day}'" for day in sorted(days - {None}))
    predicate = expr(f"{column} IN ({date_literals})") if date_literals else lit(False)
    return predicate | col(column).isNull() if None in days else predicate


def collect_distinct_days(df: DataFrame, day: str) -> Days:
    """Collect the distinct dates in ``df``. The result is bounded by the number of days, regardless of data volume."""
    return {row[0] for row in df.select(day).distinct().collect()}


def get_day_range(df: DataFrame, day: str) -> DayRange | None:
    """Return the range from the earliest to the latest date in ``df``, or ``None`` if it has no dates."""
    first, last = df.agg(F.min(day), F.max(day)).first()
    return DayRange(first, last) if first else None
