"""Replay historical data through a streaming job to backfill its tables or test checkpoint recovery."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, percentile_approx, size
from pyspark.sql.streaming import DataStreamWriter

from voltwarden.functions.columns import ColumnOrName, as_column
from voltwarden.session import new_scratch_path
from voltwarden.sources.folders import Folder

# A streaming job maps a source stream to a writer; the caller sets the checkpoint and trigger.
StreamJob = Callable[[DataFrame], DataStreamWriter]

# Larger inputs are split into more batches so that each batch's state fits in cluster memory.
MIN_BATCHES = 3
BATCH_ROWS_PER_CORE = 1_000_000

# A task writing batch partitions buffers one row group per open file.
MAX_OPEN_FILES = 32
ROW_GROUP_BYTES = 8 << 20


def replay(
    df: DataFrame, position: ColumnOrName, job: StreamJob, stop_after: int = 2
) -> None:
    """Stream all of ``df`` through ``job``, with one range of the numeric ``position`` per micro-batch.

    The job is stopped after ``stop_after`` batches and restarted from its checkpoint to process the rest.
    """
    spark = df.sparkSession
    work_dir = Folder(spark, new_scratch_path(spark))
    _write_batches(
        df.withColumn("batch", _assign_batch_number(df, position)),
        f"{work_dir.path}/waiting",
    )

    work_dir.make("inbox")
    source = (
        spark.readStream.schema(df.schema)
        .option("recursiveFileLookup", True)
        .parquet(f"{work_dir.path}/inbox")
    )
    batch_dirs = sorted(
        work_dir.matching("waiting/batch=*"),
        key=lambda name: int(name.rpartition("=")[2]),
    )
    for run_batch_dirs in (batch_dirs[:stop_after], batch_dirs[stop_after:]):
        query = (
            job(source)
            .option("checkpointLocation", f"{work_dir.path}/checkpoint")
            .start()
        )
        try:
            for batch_dir in run_batch_dirs:
                work_dir.move(batch_dir, batch_dir.replace("waiting/batch=", "inbox/"))
                query.processAllAvailable()
        finally:
            query.stop()


def _write_batches(df: DataFrame, path: str) -> None:
    """Write ``df`` partitioned by ``batch``, using concurrent file writers to avoid sorting each task's input."""
    conf = df.sparkSession.conf
    max_writers_key = "spark.sql.maxConcurrentOutputFileWriters"
    previous_value = conf.get(max_writers_key)
    conf.set(max_writers_key, MAX_OPEN_FILES)
    try:
        df.write.option("parquet.block.size", ROW_GROUP_BYTES).partitionBy(
            "batch"
        ).parquet(path)
    finally:
        conf.set(max_writers_key, previous_value)


def _assign_batch_number(df: DataFrame, position: ColumnOrName) -> Column:
    """Assign batch numbers by approximate quantile of ``position``. Rows with equal positions always share a batch."""
    rows_per_batch = (
        BATCH_ROWS_PER_CORE * df.sparkSession.sparkContext.defaultParallelism
    )
    num_batches = max(MIN_BATCHES, df.count() // rows_per_batch)
    quantiles = [i / num_batches for i in range(1, num_batches)]
    upper_bounds = df.agg(percentile_approx(position, quantiles)).first()[0] or []
    return size(
        F.filter(
            lit(upper_bounds).cast("array<bigint>"),
            lambda bound: bound < as_column(position),
        )
    )
