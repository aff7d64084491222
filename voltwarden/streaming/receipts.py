"""Exactly-once message processing across late arrivals, redeliveries and checkpoint changes.

A watermark would bound the deduplication state by dropping late messages. Instead, message IDs are stored in a table
partitioned by receive hour. Duplicates share a receive time, so a batch is checked only against its own hours.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, pmod
from pyspark.sql.streaming import DataStreamWriter

from voltwarden.functions.times import format_utc_hour, utc_day
from voltwarden.operators.versions import latest, split_duplicate_candidates
from voltwarden.session import materialize
from voltwarden.sources.warehouse import Table, TableSpec

# Number of shards for keyed state. Existing tables depend on this value.
NUM_SHARDS = 16


def for_each_batch(
    stream: DataFrame, batch_fn: Callable[[DataFrame, str], object]
) -> DataStreamWriter:
    """Call ``batch_fn`` with each micro-batch and a unique ID that stays the same if it is retried after a restart.

    Batch numbers reset with a new checkpoint, such as after a backfill, so the ID includes the streaming query ID.
    """

    def handle_batch(df: DataFrame, batch_number: int) -> None:
        query_id = df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        if not query_id:
            raise RuntimeError(
                "The stream's id is unknown; PySpark's pinned threads must not be switched off."
            )
        batch_fn(df, f"{query_id}/{batch_number}")

    return stream.writeStream.foreachBatch(handle_batch)


def build_dedup_state_spec(target_spec: TableSpec) -> TableSpec:
    """Build the spec for the state table that tracks messages already processed into ``target_spec``."""
    return TableSpec(
        f"{target_spec.name}_receipts",
        f"The messages that {target_spec.name} has taken in, and the batch that brought each.",
        "msg_id string, receive_time timestamp, batch string, dt date, hr string",
        day="dt",
        subpartition="hr",
    )


def deduplicate_batch(state_table: Table, messages: DataFrame, batch: str) -> DataFrame:
    """Record and return the distinct messages not seen in any other batch. Retries return the same result."""
    # Materialize the batch, or every use would re-read and decode all source columns, whichever ones it selects.
    unique_df, candidates_df = split_duplicate_candidates(
        materialize(messages), ["msg_id"]
    )
    deduped_df = unique_df.unionByName(
        materialize(latest(candidates_df, ["msg_id"], ["receive_time"]))
    )
    if "hr" not in deduped_df.columns:
        deduped_df = deduped_df.withColumns(
            {"dt": utc_day("receive_time"), "hr": format_utc_hour("receive_time")}
        )

    state_table.repair()
    partitions = state_table.partitions_of(deduped_df)
    seen_df = state_table.read_partitions(partitions).join(
        deduped_df.select("msg_id"), "msg_id", "left_semi"
    )
    joined_df = deduped_df.join(
        materialize(seen_df.select("msg_id", "batch")), "msg_id", "left"
    )
    state_table.add(
        joined_df.filter("batch IS NULL").withColumn("batch", lit(batch)), partitions
    )
    return joined_df.filter(coalesce("batch", lit(batch)) == batch).select(
        *messages.columns
    )


def compute_shard(key: str) -> Column:
    """Hash the ``key`` column to a state shard number."""
    return pmod(F.hash(key), lit(NUM_SHARDS))
