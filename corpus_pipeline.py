"""Turn raw documents into packed training sequences: quality and toxicity filtering, deduplication and packing.

Each stage reads the previous stage's output. The filter stages preserve the input columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from voltwarden.llm.near_duplicates import drop_near_duplicates
from voltwarden.llm.quality import drop_low_quality
from voltwarden.llm.queries import (
    read_table,
    build_toxicity_model,
    build_training_pieces,
)
from voltwarden.llm.toxicity import drop_toxic
from voltwarden.session import new_scratch_path


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base quality rules or are outliers for their language and source."""
    return drop_low_quality(docs)


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on ``docs`` and the labels in ``sf_dir``."""
    return drop_toxic(docs, build_toxicity_model(spark, docs, sf_dir))


def filter_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document from each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and return each piece with its token ids and its position in a training sequence."""
    return build_training_pieces(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("toxicity", filter_toxicity),
    ("near_duplicates", filter_near_duplicates),
    ("packing", pack_sequences),
]


def run_pipeline(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the final stage's output.

    Each stage is checkpointed as Parquet in a new directory under ``output_dir`` (shared scratch space by default) and
    read back by the next stage, so losing an executor never recomputes a completed stage.
    """
    output_dir = output_dir or new_scratch_path(spark)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}.parquet")
        docs = read_table(spark, output_dir, name)
    return docs
