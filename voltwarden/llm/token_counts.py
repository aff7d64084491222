"""Exact token statistics computed from a histogram of document lengths.

The corpus is tokenized once. A corpus of T tokens has fewer than sqrt(2T) + 1 distinct lengths, so the histogram is
small enough to store. Histograms can be summed across corpora, and all statistics are derived without rereading texts.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    greatest,
    lit,
    try_divide,
    zeroifnull,
)

from voltwarden.functions.columns import alias_columns
from voltwarden.llm.batches import list_sizes, map_slices, sanitize_text
from voltwarden.llm.tokenizing import Tokenizer
from voltwarden.session import materialize

# Suffix sums are computed in two levels: within ranges of this many lengths, then across the range totals.
LENGTHS_PER_RANGE = 4096


def compute_length_histogram(
    docs: DataFrame, tokenizer: Tokenizer, text: Column | str = "text"
) -> DataFrame:
    """Count documents (``n_docs``) by length (``n_tokens``). Null and empty texts are included with length 0."""
    length = map_slices(
        lambda texts: pa.array(list_sizes(tokenizer.encode(texts))),
        "long",
        sanitize_text(text),
    )
    return (
        docs.select(length.alias("n_tokens"))
        .groupBy("n_tokens")
        .agg(count("*").alias("n_docs"))
    )


def compute_length_profile(histogram: DataFrame) -> DataFrame:
    """Compute cumulative statistics for each length, treating it as a context limit. Duplicate lengths are summed first.

    ``longer_docs`` and ``longer_tokens`` are the suffix sums over all greater lengths. ``truncated_tokens`` is the token
    count after truncating every document to this length, and ``quantile`` is the fraction of documents that already fit.
    ``total_docs`` and ``total_tokens`` are the same on every row. Length 0 always has a row, even without documents.
    """
    zero_row = histogram.sparkSession.range(1).select(
        *alias_columns(n_tokens="id", n_docs="id")
    )
    merged = (
        histogram.select(zero_row.columns)
        .union(zero_row)
        .groupBy("n_tokens")
        .agg(F.sum("n_docs").alias("n_docs"))
    )
    lengths = materialize(merged).withColumn(
        "range", floor(col("n_tokens") / LENGTHS_PER_RANGE)
    )
    doc_count = F.sum("n_docs")
    token_count = F.sum(col("n_docs") * col("n_tokens"))
    min_length = F.min("n_tokens")

    higher_ranges_window = Window.orderBy(desc("range")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    all_ranges_window = higher_ranges_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranges = lengths.groupBy("range").agg(
        *alias_columns(docs=doc_count, tokens=token_count, shortest=min_length)
    )
    ranges = ranges.select(
        "range",
        *alias_columns(
            docs_above=zeroifnull(F.sum("docs").over(higher_ranges_window)),
            tokens_above=zeroifnull(F.sum("tokens").over(higher_ranges_window)),
            shortest_above=F.min("shortest").over(higher_ranges_window),
            total_docs=F.sum("docs").over(all_ranges_window),
            total_tokens=F.sum("tokens").over(all_ranges_window),
        ),
    )

    longer_window = (
        Window.partitionBy("range")
        .orderBy(desc("n_tokens"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    profile = lengths.join(ranges, "range").select(
        "n_tokens",
        "n_docs",
        *alias_columns(
            next_length=coalesce(min_length.over(longer_window), "shortest_above"),
            longer_docs=zeroifnull(doc_count.over(longer_window)) + col("docs_above"),
            longer_tokens=zeroifnull(token_count.over(longer_window))
            + col("tokens_above"),
        ),
        "total_docs",
        "total_tokens",
    )
    quantile = try_divide(col("total_docs") - col("longer_docs"), "total_docs")
    return profile.withColumns(
        {**_truncation_columns(col("n_tokens")), "quantile": quantile}
    )


def _truncation_columns(limit: Column) -> Mapping[str, Column]:
    lost_tokens = col("longer_tokens") - limit * col("longer_docs")
    return {
        "truncated_tokens": col("total_tokens") - lost_tokens,
        "lost_tokens": lost_tokens,
    }


def compute_truncation_totals(profile: DataFrame, limits: Sequence[int]) -> DataFrame:
    """For each non-negative ``context_limit``, count the documents that exceed it and the tokens left after truncation."""
    limit_array = lit(sorted(set(limits))).cast("array<long>")
    length = col("n_tokens")
    next_length = col("next_length")
    row_limits = F.filter(
        limit_array,
        lambda limit: (limit >= length)
        & (next_length.isNull() | (limit < next_length)),
    )
    exploded = profile.withColumn("context_limit", explode(row_limits))
    totals = alias_columns(**_truncation_columns(col("context_limit")))
    return exploded.select(
        "context_limit", "longer_docs", *totals, "total_docs", "total_tokens"
    )


def compute_length_quantiles(
    profile: DataFrame, probabilities: Sequence[float]
) -> DataFrame:
    """Return the nearest-rank quantile of ``n_tokens`` for each probability in [0, 1], reported as ``share``."""
    # Use decimals so that floating-point error does not round 0.07 * 100 documents up to rank 8.
    probs = lit([Decimal(str(prob)) for prob in sorted(set(probabilities))]).cast(
        "array<decimal(13, 12)>"
    )
    max_rank = col("total_docs") - col("longer_docs")

    def is_in_rank_range(prob: Column) -> Column:
        return greatest(ceil(prob * col("total_docs")), lit(1)).between(
            max_rank - col("n_docs") + 1, max_rank
        )

    return profile.select(
        explode(F.filter(probs, is_in_rank_range).cast("array<double>")).alias("share"),
        "n_tokens",
    )
