"""Geospatial analyses: reverse geocoding of alarms and accidents, grid heatmaps, and hotspot detection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    expr,
    floor,
    get,
    greatest,
    lag,
    least,
    lit,
    sequence,
    sort_array,
    struct,
    substring,
    when,
)

from voltwarden.dimensions.regions import CITY, DISTRICT, PROVINCE
from voltwarden.facts.samples import build_samples
from voltwarden.functions.aggregates import count_matching, total
from voltwarden.functions.columns import (
    UNKNOWN_KEY,
    unpivot_columns,
    is_non_empty,
    alias_columns,
    fill_null,
    fill_unknown,
)
from voltwarden.functions.geo import to_grid_cell, has_valid_coordinates
from voltwarden.functions.units import degrees
from voltwarden.operators.combine import union_by_name
from voltwarden.operators.components import connected_components
from voltwarden.operators.skew import skew_aware_join
from voltwarden.session import materialize

LEVELS = {"district": DISTRICT, "city": CITY, "province": PROVINCE}
CELLS_PER_DEGREE = 100
MIN_DENSE_CELL_EVENTS = 3
GRID_CELL_KEY = ["cell_y", "cell_x"]


def _to_tile_index(coordinate: str) -> Column:
    """Floor a coordinate to its one-degree tile. Out-of-range values are clamped to bound the number of tiles."""
    return floor(greatest(lit(-180.0), least(lit(180.0), coordinate)))


def _with_region_hierarchy(regions: DataFrame) -> DataFrame:
    """Add the first ``district``, ``city`` and ``province`` among a region, its parent and its grandparent."""
    aliases = ("self", "parent", "grandparent")
    hierarchy = regions.alias("self")
    for child, ancestor in zip(aliases, aliases[1:]):
        is_parent = col(f"{child}.parent_id") == col(f"{ancestor}.region_id")
        hierarchy = hierarchy.join(regions.alias(ancestor), is_parent, "left")

    def build_region_struct(name: str) -> Column:
        return struct(f"{name}.region_id", f"{name}.region_name")

    def find_region_at_level(level: int) -> Column:
        return coalesce(
            *(
                when(col(f"{name}.region_level") == level, build_region_struct(name))
                for name in aliases
            )
        )

    level_columns = {
        name: find_region_at_level(level) for name, level in LEVELS.items()
    }
    return hierarchy.select(
        "self.*", *alias_columns(region=build_region_struct("self"), **level_columns)
    )


def with_region(points: DataFrame, regions: DataFrame) -> DataFrame:
    """Add the most specific ``region`` containing each point, and its ``district``, ``city`` and ``province``.

    Each is a struct of id and name, or null. Region bounding boxes are indexed by one-degree tile, most specific first,
    so a point's ``lat`` and ``lon`` are tested only against the boxes that overlap its tile.
    """
    boxes = _with_region_hierarchy(regions).filter(
        col("region_level").isin(*LEVELS.values())
        & expr("min_lat < max_lat AND min_lon < max_lon")
    )
    box_columns = ("region", *LEVELS, "min_lat", "max_lat", "min_lon", "max_lon")
    sortable_box = struct((-col("region_level")).alias("order"), *box_columns)
    tiles = (
        boxes.withColumn(
            "_y",
            explode(sequence(_to_tile_index("min_lat"), _to_tile_index("max_lat"))),
        )
        .withColumn(
            "_x",
            explode(sequence(_to_tile_index("min_lon"), _to_tile_index("max_lon"))),
        )
        .groupBy("_y", "_x")
        .agg(sort_array(collect_list(sortable_box)).alias("_boxes"))
    )

    def contains_point(box: Column) -> Column:
        lat, lon = col("lat"), col("lon")
        return (
            (box["min_lat"] <= lat)
            & (lat < box["max_lat"])
            & (box["min_lon"] <= lon)
            & (lon < box["max_lon"])
        )

    return (
        skew_aware_join(
            points.withColumns(
                {"_y": _to_tile_index("lat"), "_x": _to_tile_index("lon")}
            ),
            tiles,
            ["_y", "_x"],
        )
        .withColumn("_box", get(F.filter("_boxes", contains_point), 0))
        .select(*points.columns, *(f"_box.{name}" for name in ("region", *LEVELS)))
    )


def _get_region_columns(region: str) -> list[Column]:
    return alias_columns(
        region_id=fill_null(f"{region}.region_id", UNKNOWN_KEY),
        region_name=f"{region}.region_name",
    )


def reverse_geocode_alarms(telemetry: DataFrame, regions: DataFrame) -> DataFrame:
    """Look up the region of every sample that has a fault code."""
    samples = build_samples(
        telemetry,
        lat=degrees("lat"),
        lon=degrees("lon"),
        alarming=is_non_empty("fault_codes"),
    )
    points = samples.filter("alarming").select("vin", "collect_time", "lat", "lon")
    return with_region(points, regions).select(
        *points.columns,
        *_get_region_columns("region"),
        *alias_columns(city="city.region_name", province="province.region_name"),
    )


def aggregate_accidents_by_region(
    accidents: DataFrame, regions: DataFrame
) -> DataFrame:
    """Aggregate monthly accidents by the district, city and province of the accident, not the vehicle's home region.

    An accident with no coordinates, or no matching region at a grain, is counted under region id -1 for that grain.
    """
    month = fill_unknown(
        substring(col("accident_date").cast("string"), 1, len("yyyy-MM"))
    )
    return (
        with_region(accidents, regions)
        .select(
            "*",
            unpivot_columns(
                "grain", "place", **{name.upper(): name for name in LEVELS}
            ),
        )
        .groupBy("grain", *_get_region_columns("place"), month.alias("accident_month"))
        .agg(
            *alias_columns(
                accident_cnt=count("*"),
                vehicle_cnt=count_distinct("vin"),
                minor_cnt=count_matching("accident_level", "MINOR"),
                major_cnt=count_matching("accident_level", "MAJOR"),
                fire_cnt=count_matching("is_fire", 1),
                casualty_cnt=total("casualties"),
            )
        )
    )


def _assign_grid_cells(events: DataFrame) -> DataFrame:
    return events.filter(has_valid_coordinates(col("lat"), col("lon"))).select(
        "vin",
        *alias_columns(
            cell_y=to_grid_cell("lat", CELLS_PER_DEGREE),
            cell_x=to_grid_cell("lon", CELLS_PER_DEGREE),
        ),
    )


def build_heatmap(**events_by_kind: DataFrame) -> DataFrame:
    """Count events and distinct vehicles per event kind and grid cell."""
    grid_events = union_by_name(
        *(
            _assign_grid_cells(events).withColumn("event_kind", lit(kind))
            for kind, events in events_by_kind.items()
        )
    )
    return grid_events.groupBy("event_kind", *GRID_CELL_KEY).agg(
        *alias_columns(event_cnt=count("*"), vehicle_cnt=count_distinct("vin"))
    )


def find_hotspots(
    events: DataFrame, min_events: int = MIN_DENSE_CELL_EVENTS
) -> DataFrame:
    """Cluster dense cells that share an edge or a corner into hotspots, each identified by its first cell.

    Contiguous cells in a grid row are first merged into strips, so connected components runs on strips, not cells.
    """
    dense_cells = (
        _assign_grid_cells(events)
        .groupBy(*GRID_CELL_KEY)
        .agg(count("*").alias("event_cnt"))
        .filter(col("event_cnt") >= min_events)
    )
    y, x = col("cell_y"), col("cell_x")
    row_window = Window.partitionBy(y).orderBy(x)
    cells = materialize(
        dense_cells.withColumn(
            "_opens", when(~lag(x).over(row_window).eqNullSafe(x - 1), x)
        )
        .withColumn(
            "strip",
            struct(
                *alias_columns(hotspot_y=y, hotspot_x=F.max("_opens").over(row_window))
            ),
        )
        .drop("_opens")
    )
    neighbours = cells.select(
        *alias_columns(
            cell_y=y + 1, cell_x=explode(array(x - 1, x, x + 1)), lower_strip="strip"
        )
    )
    components = connected_components(
        cells.join(neighbours, GRID_CELL_KEY), "strip", "lower_strip"
    )

    hotspot_key = ["hotspot_y", "hotspot_x"]
    hotspot_cells = (
        cells.join(components, col("strip") == col("node"), "left")
        .withColumn("_zone", coalesce("root", "strip"))
        .select(*GRID_CELL_KEY, "event_cnt", "_zone.*")
    )
    hotspot_sizes = hotspot_cells.groupBy(*hotspot_key).agg(
        *alias_columns(
            hotspot_cell_cnt=count("*"), hotspot_event_cnt=F.sum("event_cnt")
        )
    )
    return hotspot_cells.join(hotspot_sizes, hotspot_key).select(
        *hotspot_cells.columns, "hotspot_cell_cnt", "hotspot_event_cnt"
    )
