"""Maintain the current state of the rescue desk's work orders from the CDC feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from voltwarden.days import collect_distinct_days
from voltwarden.facts.cases import get_current_workorders
from voltwarden.plans.merging import merge_into
from voltwarden.session import materialize
from voltwarden.sources.changes import CHANGE_VERSION_COLUMNS
from voltwarden.sources.warehouse import TableSpec, Warehouse
from voltwarden.streaming.receipts import compute_shard

LIVE_WORKORDERS = TableSpec(
    "live_workorders",
    "The latest state of each work order, as of the last batch of changes.",
    """workorder_id string, vin string, workorder_status string, priority string, handle_result string,
    create_time_wo timestamp, close_time timestamp, response_lag_sec bigint, ts bigint, log_id bigint""",
    internal="create_date date",
    day="create_date",
    key=("workorder_id",),
    version=CHANGE_VERSION_COLUMNS,
)

WORKORDER_DAYS = TableSpec(
    "workorder_days",
    "Every day that each work order was ever filed under, so that a batch opens only the days of its own orders.",
    "workorder_id string, create_date date, shard int",
    subpartition="shard",
    sort_by=("workorder_id",),
)

TABLES = (WORKORDER_DAYS, LIVE_WORKORDERS)


def apply_changes(warehouse: Warehouse, changes: DataFrame) -> None:
    """Upsert a batch of changes by version rather than arrival order, so replayed or out-of-order batches are safe."""
    index_table = warehouse[WORKORDER_DAYS]
    workorders_df = materialize(get_current_workorders(changes))
    entries_df = workorders_df.select(
        "workorder_id", "create_date", compute_shard("workorder_id").alias("shard")
    )
    index_table.repair()
    shards = index_table.partitions_of(entries_df)
    existing_df = materialize(
        index_table.read_partitions(shards).join(
            entries_df, "workorder_id", "left_semi"
        )
    )
    # Write the index first: an extra entry is harmless, but a missing one would hide a stale version from the merge.
    index_table.add(entries_df.subtract(existing_df), shards)
    merge_into(
        warehouse[LIVE_WORKORDERS],
        workorders_df,
        former_days=collect_distinct_days(existing_df, "create_date"),
    )


def track_workorders(changes: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Upsert every CDC micro-batch into the live table. All ``TABLES`` must exist in the warehouse."""
    return changes.writeStream.foreachBatch(lambda df, _: apply_changes(warehouse, df))
