"""Region dimension: the administrative hierarchy of provinces, cities and districts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat, lit, substring, when

from voltwarden.functions.columns import (
    UNKNOWN_KEY,
    ColumnOrName,
    alias_columns,
    fill_null,
    all_not_null,
)
from voltwarden.sources.warehouse import TableSpec

REGIONS = TableSpec(
    "dim_region",
    "One row per region without subregions, with the city and province above it.",
    """region_id string, region_name string, province_id string, province_name string, city_id string,
    city_name string, district_id string, district_name string, region_level int, full_name string""",
)

PROVINCE, CITY, DISTRICT = 1, 2, 3
NOT_APPLICABLE = "N/A"


def province_code(region_code: ColumnOrName) -> Column:
    """Extract the two-digit province prefix from a region code."""
    return substring(region_code, 1, 2)


def city_code(region_code: ColumnOrName) -> Column:
    """Extract the four-digit city prefix from a region code."""
    return substring(region_code, 1, 4)


def flatten_regions(regions: DataFrame) -> DataFrame:
    """Flatten the hierarchy to one row per leaf region, dropping orphans that do not roll up to a province."""

    def select_level(level: int, prefix: str, **extra_columns: str) -> DataFrame:
        columns = {
            f"{prefix}_id": "region_id",
            f"{prefix}_name": "region_name",
            **extra_columns,
        }
        return regions.filter(col("region_level") == level).select(
            *alias_columns(**columns)
        )

    def get_name_or_empty(prefix: str) -> Column:
        return when(all_not_null(f"{prefix}_id"), col(f"{prefix}_name")).otherwise("")

    hierarchy = (
        select_level(PROVINCE, "province")
        .join(
            select_level(CITY, "city", province_id="parent_id"), "province_id", "left"
        )
        .join(
            select_level(DISTRICT, "district", city_id="parent_id"), "city_id", "left"
        )
    )
    return hierarchy.select(
        "province_id",
        "province_name",
        *alias_columns(
            region_id=coalesce("district_id", "city_id", "province_id"),
            region_name=coalesce("district_name", "city_name", "province_name"),
            region_level=when(all_not_null("district_id"), DISTRICT)
            .when(all_not_null("city_id"), CITY)
            .otherwise(PROVINCE),
            full_name=concat(
                "province_name",
                get_name_or_empty("city"),
                get_name_or_empty("district"),
            ),
            city_id=fill_null("city_id", UNKNOWN_KEY),
            city_name=fill_null("city_name", NOT_APPLICABLE),
            district_id=fill_null("district_id", UNKNOWN_KEY),
            district_name=fill_null("district_name", NOT_APPLICABLE),
        ),
    )


def with_region_name(
    df: DataFrame,
    regions: DataFrame,
    code_column: str,
    padding: str,
    output_column: str,
) -> DataFrame:
    """Add the region name as ``output_column``, using ``code_column`` suffixed with ``padding`` as the join key."""
    region_lookup = regions.select(
        col("region_id").alias("_id"), col("region_name").alias(output_column)
    )
    return df.join(
        region_lookup, concat(code_column, lit(padding)) == col("_id"), "left"
    ).drop("_id")
