"""Spark session settings, shared scratch space and concurrent job submission."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import FIRST_EXCEPTION, ThreadPoolExecutor, wait

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Splitting a partition skewed by a hot vehicle or station key is worth an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording a call site for every column makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Streaming jobs checkpoint in every micro-batch, so let Spark clean up unreferenced checkpoints.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # One nightly run compiles far more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# In local mode, listing directories on the driver is cheaper than a listing job, and small writes should use every core.
LOCAL_MODE_SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "10000",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k",
    "spark.buffer.pageSize": "2m",
    "spark.ui.showConsoleProgress": "false",
}

MAX_CONCURRENT_JOBS = 8


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. None of them affects results, including the time zone."""
    builder = SparkSession.builder.appName("voltwarden").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def _get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``; only a single-machine session may do without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="voltwarden-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique scratch path on storage shared by all executors."""
    return f"{_get_checkpoint_dir(spark)}/voltwarden-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a reliable checkpoint that survives executor loss."""
    _get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def stash(df: DataFrame, compression: str | None = None) -> DataFrame:
    """Materialize ``df`` as Parquet in the scratch space, so that downstream reads benefit from column pruning."""
    path = new_scratch_path(df.sparkSession)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def run_concurrently(spark: SparkSession, jobs: Iterable[Callable[[], object]]) -> None:
    """Run independent Spark jobs concurrently. On failure, cancel jobs that have not started and re-raise the error."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        done, pending = wait(futures, return_when=FIRST_EXCEPTION)
        for future in pending:
            future.cancel()
    for future in done:
        future.result()
