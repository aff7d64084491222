"""GPS coordinate validation and grid indexing for spatial aggregation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import rint, when

from voltwarden.functions.columns import ColumnOrName, as_column, fill_null


def has_gps_drift(lat: Column, lon: Column) -> Column:
    """Check whether the receiver reported a zero coordinate or an out-of-range latitude."""
    return (lat == 0) | (lon == 0) | (F.abs(lat) > 90)


def has_valid_coordinates(lat: Column, lon: Column) -> Column:
    """Check whether both coordinates are non-null, in range and non-zero."""
    return fill_null(~has_gps_drift(lat, lon) & (F.abs(lon) <= 180), False)


def is_invalid_gps_fix(lat: Column, lon: Column, gps_status: Column) -> Column:
    """Check whether a GPS fix is known to be invalid. Null coordinates alone do not make it invalid."""
    return fill_null(
        has_gps_drift(lat, lon) | (F.abs(lon) > 180) | (gps_status == 1), False
    )


def to_grid_cell(coordinate: ColumnOrName, cells_per_degree: int) -> Column:
    """Return a coordinate's grid cell index, counted from zero degrees. Lower cell edges are inclusive.

    Compares against the nearest edge because flooring is prone to floating-point error: 0.29 * 100 is 28.999...
    """
    coordinate = as_column(coordinate)
    nearest_edge = rint(coordinate * cells_per_degree)
    return (
        when(coordinate < nearest_edge / cells_per_degree, nearest_edge - 1)
        .otherwise(nearest_edge)
        .cast("int")
    )
