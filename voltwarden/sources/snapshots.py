"""The twelve master tables, stored as one full snapshot per day."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lit, max_by, when
from pyspark.sql.types import StructType

from voltwarden.days import DayRange
from voltwarden.functions.columns import alias_columns, fill_null
from voltwarden.operators.combine import union_by_name
from voltwarden.session import run_concurrently
from voltwarden.sources.inputs import MASTERS, SCHEMAS, RawInputs
from voltwarden.sources.warehouse import TableSpec, Warehouse


def snapshot_table(name: str) -> TableSpec:
    """Build the spec for one master table, flattening its details struct into top-level columns."""
    master = MASTERS[name]
    schema = StructType.fromDDL(SCHEMAS[master.source])
    if master.details:
        top_level_fields = [
            schema[column] for column in (master.id_column, *master.shared, "dt")
        ]
        schema = StructType([*top_level_fields, *schema[master.details].dataType])
    return TableSpec(
        f"master_{name}",
        f"Daily full snapshots of the {name} master.",
        schema.toDDL(),
        day="dt",
    )


def create_snapshot_tables(warehouse: Warehouse) -> Warehouse:
    """Create all master snapshot tables."""
    return warehouse.create(*map(snapshot_table, MASTERS))


def load_snapshots(
    warehouse: Warehouse, raw: RawInputs, days: DayRange | None = None
) -> None:
    """Overwrite the snapshots for ``days`` (default: yesterday) in every master table."""
    days = DayRange.of(days)
    jobs = [
        partial(warehouse[snapshot_table(name)].replace_days, raw.master(name), days)
        for name in MASTERS
    ]
    run_concurrently(warehouse.spark, jobs)


def compute_snapshot_churn(warehouse: Warehouse) -> DataFrame:
    """Count each stored snapshot's rows and the IDs added and removed since the previous available snapshot."""
    ids_df = union_by_name(
        *(
            warehouse[snapshot_table(name)]
            .read()
            .select("dt", *alias_columns(id=master.id_column, master_name=lit(name)))
            for name, master in MASTERS.items()
        )
    )
    # An ID is retained if it was last seen in the previous snapshot. ``last_seen`` cannot be later, so only its max matters.
    snapshot_counts_df = (
        ids_df.withColumn(
            "last_seen",
            lag("dt").over(Window.partitionBy("id", "master_name").orderBy("dt")),
        )
        .groupBy("master_name", "dt", "last_seen")
        .count()
        .groupBy("master_name", "dt")
        .agg(
            *alias_columns(
                row_cnt=F.sum("count"),
                last_seen=F.max("last_seen"),
                seen_then=max_by("count", "last_seen"),
            )
        )
    )
    snapshot_window = Window.partitionBy("master_name").orderBy("dt")
    retained_cnt = when(
        col("last_seen") == lag("dt").over(snapshot_window), col("seen_then")
    ).otherwise(0)
    return snapshot_counts_df.select(
        "master_name",
        "dt",
        "row_cnt",
        *alias_columns(
            added_cnt=col("row_cnt") - retained_cnt,
            removed_cnt=fill_null(lag("row_cnt").over(snapshot_window), 0)
            - retained_cnt,
        ),
    )
