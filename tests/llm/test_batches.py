"""Test that slicing preserves row alignment regardless of how the input is batched."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql.functions import col

from voltwarden.llm import batches


def test_oversized_row_gets_separate_slice():
    slices = batches.iter_slices(
        pa.array(["ab", "cd", "e" * 9, None, "f"]), max_items=4
    )
    assert [(row_slice.start, row_slice.stop) for row_slice in slices] == [
        (0, 2),
        (2, 3),
        (3, 5),
    ]


def test_map_slices_preserves_row_alignment_across_batches(spark, monkeypatch):
    monkeypatch.setattr(batches, "READ_AHEAD_BYTES", 2 * batches.BATCH_BYTES)
    df = spark.range(3_000, numPartitions=1).selectExpr(
        "id", "repeat('x', int(id) * 5) AS text"
    )
    result_df = df.withColumn(
        "echo",
        batches.map_slices(lambda texts: pc.ascii_upper(texts), "string", col("text")),
    )
    assert result_df.filter("echo = upper(text)").count() == 3_000
    assert spark.conf.get(batches.BATCH_SETTING) == str(batches.BATCH_BYTES)
