"""Decode raw integer readings from vehicle terminals into physical units."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    floor,
    lit,
    rint,
    transform,
    try_divide,
)

from voltwarden.functions.columns import ColumnOrName, as_column


@dataclass(frozen=True)
class LinearEncoding:
    """A linear encoding: the physical value is ``(raw - offset) / scale``."""

    scale: int
    offset: int = 0

    def __call__(self, raw: ColumnOrName) -> Column:
        return (as_column(raw).cast("double") - self.offset) / self.scale

    def spread(self, high: ColumnOrName, low: ColumnOrName) -> Column:
        """Return ``high - low`` in physical units. Subtracting before scaling avoids rounding errors at thresholds."""
        return (as_column(high).cast("double") - as_column(low)) / self.scale

    def mean(self, readings: ColumnOrName) -> Column:
        """Return the decoded mean of an array of readings, or null if the array is empty or contains a null."""
        total = aggregate(readings, lit(0.0), lambda acc, reading: acc + reading)
        return self(try_divide(total, array_size(readings)))

    def each(self, readings: ColumnOrName) -> Column:
        """Decode each array element, preserving order and nulls."""
        return transform(readings, lambda reading: self(reading))

    def encode(self, value: ColumnOrName) -> Column:
        """Encode a physical value as the nearest raw integer, returned as a double."""
        return rint(as_column(value) * self.scale) + self.offset


# Wire encodings used by the vehicle terminals and the charging platform.
kilometres = LinearEncoding(10)
volts = LinearEncoding(10)
percentage = LinearEncoding(10)
newton_metres = LinearEncoding(10)
amperes = LinearEncoding(10, offset=10_000)
cell_volts = LinearEncoding(1_000)
celsius = LinearEncoding(1, offset=40)
degrees = LinearEncoding(1_000_000)
kilowatt_hours = LinearEncoding(100)
MONEY_ENCODING = LinearEncoding(100)

# Durations and energy are estimated from sample counts, assuming one report every 30 seconds.
REPORT_PERIOD_SECONDS = 30


def samples_to_minutes(sample_count: ColumnOrName) -> Column:
    """Convert a sample count to an estimated duration in whole minutes."""
    return floor(as_column(sample_count) * REPORT_PERIOD_SECONDS / 60)


def tenths(value: ColumnOrName) -> Column:
    """Scale a reading with one decimal place to whole tenths, so sums are exact and order-independent."""
    return rint(as_column(value) * 10)


def power_centiwatts(voltage: ColumnOrName, current: ColumnOrName) -> Column:
    """Return a sample's power in whole centiwatts, ignoring the direction of the current."""
    return tenths(voltage) * F.abs(tenths(current))


def centiwatts_to_kwh(total_centiwatts: ColumnOrName) -> Column:
    """Convert summed sample power to kilowatt-hours, assuming each sample lasts one report period."""
    return as_column(total_centiwatts) / (100_000 * 3600 / REPORT_PERIOD_SECONDS)
