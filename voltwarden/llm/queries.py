"""Queries that run each corpus operator with production settings on a full table from a directory of Parquet tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, sha2, size

from voltwarden.functions.columns import alias_columns
from voltwarden.llm import byte_bpe, packing, quality, token_counts, top_k, toxicity
from voltwarden.llm.html_text import extract_text
from voltwarden.llm.licenses import scan_licenses
from voltwarden.llm.near_duplicates import find_duplicate_groups
from voltwarden.llm.tokenizing import WordTokenizer, get_vocabulary_path

WORD_VOCABULARY = "word_bpe_49k.json"
BYTE_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
TRAINING_PACKING_SETTINGS = packing.PackingSettings(end_id=2, capacity=4096)

NEAREST_VECTORS_SQL = """
WITH usable AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS steps
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
),
scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.steps, c.steps)::BIGINT AS score
    FROM usable q JOIN usable c ON c.vec_id <> q.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank, vec_id, score
FROM scored
QUALIFY rank <= 5
"""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``<name>.parquet``, which may be a file or a directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Return a predicate selecting the third of documents whose labels are held out for evaluation."""
    return crc32(col("doc_id").cast("string")) % 3 == 1


def build_toxicity_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> toxicity.ToxicityModel:
    """Train a toxicity model on ``docs`` and the labelled documents in ``data_dir``, excluding held-out labels."""
    train_labels = read_table(spark, data_dir, "labels").filter(~is_held_out())
    return toxicity.train_toxicity(
        docs,
        toxicity.sample_labelled_examples(
            read_table(spark, data_dir, "documents"), train_labels
        ),
    )


def build_training_pieces(docs: DataFrame) -> DataFrame:
    """Pack documents into training sequences and return each piece's placement, token ``ids`` and their checksum."""
    packed = packing.pack(
        docs,
        WordTokenizer(get_vocabulary_path(WORD_VOCABULARY)),
        TRAINING_PACKING_SETTINGS,
    )
    checksum = crc32("ids").alias("ids_crc32")
    return packed.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the title and visible text of every web page."""
    return extract_text(read_table(spark, data_dir, "pages")).select(
        "page_id", "url", "title", "text"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and whether its label was held out of training."""
    docs = read_table(spark, data_dir, "documents")
    scored = toxicity.score_toxicity(docs, build_toxicity_model(spark, docs, data_dir))
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def token_length_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quantile of each document length in tokens and the corpus coverage at that context length."""
    docs = read_table(spark, data_dir, "documents")
    tokenizer = WordTokenizer(get_vocabulary_path(WORD_VOCABULARY))
    return token_counts.compute_length_profile(
        token_counts.compute_length_histogram(docs, tokenizer)
    )


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, returning its token count and digests of the token ids and decoded bytes."""
    bpe = byte_bpe.ByteBPE.from_file(get_vocabulary_path(BYTE_VOCABULARY))
    return byte_bpe.round_trip(read_table(spark, data_dir, "documents"), bpe).select(
        "doc_id",
        *alias_columns(
            n_tokens=size("token_ids").cast("long"),
            ids_sha256=sha2(
                array_join(col("token_ids").cast("array<string>"), ","), 256
            ),
            decoded_sha256=sha2("decoded", 256),
        ),
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences detected in each document and their positions."""
    scanned = scan_licenses(read_table(spark, data_dir, "documents"))
    return scanned.select("doc_id", "licenses", "license_terms", "license_matches")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five nearest neighbours by quantised inner product for each vector whose id is a multiple of 50."""
    vectors = read_table(spark, data_dir, "embeddings").withColumn(
        "embedding", top_k.quantise("embedding", 256)
    )
    return top_k.search(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and quality flags, using the thresholds for its language and source."""
    results = quality.assess_quality(read_table(spark, data_dir, "documents"))
    return results.select(
        "doc_id", *quality.COUNT_COLUMNS, "base_failed", "kept", "outliers"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's group of exact and near-duplicates, and whether deduplication keeps the document."""
    return find_duplicate_groups(read_table(spark, data_dir, "documents"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the layout of all documents packed into 4,096-token sequences, with a checksum of each piece's token ids."""
    return build_training_pieces(read_table(spark, data_dir, "documents")).drop("ids")
