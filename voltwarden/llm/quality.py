"""Quality filtering with thresholds learned per language and source.

Long words are normal in German and symbols are normal in code, so a single cutoff cannot fit a whole corpus. Each signal
is sketched per language and source, and the quartiles give outlier thresholds (Tukey fences) that are joined back to
the documents. The thresholds reject outliers rather than a fixed fraction, so a clean group loses no documents.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    coalesce,
    col,
    greatest,
    lit,
    size,
    struct,
    try_divide,
    when,
)

from voltwarden.functions.columns import alias_columns
from voltwarden.llm import quantile_sketch
from voltwarden.llm.batches import (
    to_list_array,
    to_struct_array,
    flatten_string_bytes,
    list_sizes,
    map_slices,
    segment_sums,
    sanitize_text,
)
from voltwarden.llm.words import Words, dense_codes
from voltwarden.operators.skew import skew_aware_join
from voltwarden.session import materialize

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Characters that are more common in tables, code and spam than in prose.
SYMBOLS = b"#*$%&|<>"


@dataclass(frozen=True)
class Signal:
    """A ratio of two counts where high values indicate low quality, as do low values if ``two_sided`` is set.

    ``least_spread`` is a floor on the interquartile range, which collapses when the count is zero for most documents.
    Without it, a single symbol would be an outlier in a source of plain prose.
    """

    name: str
    count: str
    per: str
    least_spread: float
    two_sided: bool = False

    @property
    def value(self) -> Column:
        return try_divide(self.count, self.per)


SIGNALS = (
    Signal("word_length", "word_chars", "n_words", least_spread=0.4, two_sided=True),
    Signal("symbols", "n_symbols", "n_words", least_spread=0.04),
    Signal("duplicate_lines", "n_dup_lines", "n_lines", least_spread=0.15),
    Signal("repeated_words", "n_repeat_words", "n_words", least_spread=0.15),
)


@dataclass(frozen=True)
class QualityRules:
    """Quality filter settings. The base rules, ``min_words`` and ``max_repeat_percent``, apply to every document.

    Each threshold is ``fence_spreads`` interquartile ranges beyond its quartile. A source with fewer than
    ``min_documents`` in a language falls back to the language's thresholds, or the corpus's if that is also too small.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    fence_spreads: float = 3.0
    min_documents: int = 100
    signals: tuple[Signal, ...] = SIGNALS


def _compute_text_counts(texts: pa.Array) -> pa.StructArray:
    words = Words.between_spaces(texts)
    lines = _encode_lines(texts)
    vocab_bytes, byte_counts = flatten_string_bytes(words.vocabulary)
    symbol_counts = segment_sums(np.isin(vocab_bytes, list(SYMBOLS)), byte_counts)
    return to_struct_array(
        n_words=words.sizes,
        word_chars=segment_sums(
            pc.utf8_length(words.vocabulary).to_numpy()[words.codes], words.sizes
        ),
        n_symbols=segment_sums(symbol_counts[words.codes], words.sizes),
        n_dup_lines=lines.sizes - lines.distinct().sizes,
        n_repeat_words=segment_sums(_in_repeated_trigram(words), words.sizes),
        n_lines=lines.sizes,
    )


def _encode_lines(texts: pa.Array) -> Words:
    lines_by_text = pc.split_pattern(texts, "\n")
    lines = lines_by_text.flatten()
    return Words.of_lists(
        to_list_array(
            pc.if_else(pc.ascii_is_space(lines), "", lines), list_sizes(lines_by_text)
        )
    )


def _in_repeated_trigram(words: Words) -> np.ndarray:
    """Return a mask of the words in trigrams that repeat within their text. Uses exact trigram codes, not hashes."""
    text_ids = words.owners()
    codes = words.codes
    vocab_size = len(words.vocabulary)
    starts = np.flatnonzero(text_ids[:-2] == text_ids[2:])
    bigrams = dense_codes(
        (text_ids[starts] * vocab_size + codes[starts]) * vocab_size + codes[starts + 1]
    )
    is_repeated = np.bincount(bigrams)[bigrams] > 1
    starts = starts[is_repeated]
    trigrams = dense_codes(bigrams[is_repeated] * vocab_size + codes[starts + 2])
    mask = np.zeros(len(codes), bool)
    mask[starts[np.bincount(trigrams)[trigrams] > 1, None] + np.arange(3)] = True
    return mask


def with_quality_counts(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add counts computed over each full text and ``base_failed``, replacing existing columns with the same names.

    Words are split on ASCII whitespace, and ``word_chars`` counts their code points. ``n_lines`` counts non-blank lines,
    and ``n_dup_lines`` those that duplicate an earlier line. A null or empty text has all counts 0 and fails.
    """
    names = (*COUNT_COLUMNS, "n_lines")
    counts = map_slices(
        _compute_text_counts,
        ", ".join(f"{name} long" for name in names),
        sanitize_text("text"),
    )
    # Name the temporary struct column after one of its fields to avoid overwriting an unrelated column.
    metrics = docs.withColumn(names[0], counts).withColumns(
        {name: col(names[0])[name] for name in names}
    )
    is_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * col(
        "n_words"
    )
    return metrics.withColumn(
        "base_failed", (col("n_words") < rules.min_words) | is_repetitive
    )


def sketch_signals(
    metrics: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Build a quantile sketch of each signal per ``lang`` and ``source`` from documents that pass the base rules."""
    values = metrics.filter("NOT base_failed").select(
        "lang", "source", *(s.value.alias(s.name) for s in rules.signals)
    )
    long_form = values.unpivot(["lang", "source"], None, "signal", "value")
    return quantile_sketch.sketch(long_form, ["lang", "source", "signal"], "value")


def compute_thresholds(
    sketches: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return a ``fences`` struct per ``lang`` and ``source``, with ``low`` and ``high`` thresholds for each signal.

    ``sketches`` may be a union of sketches from several batches. A null language or source forms its own group.
    """
    # Wrap the language in a struct to make the join key null-safe.
    sketches = materialize(sketches).withColumn("language", struct("lang"))

    def compute_quartiles(level: str, *keys: str) -> DataFrame:
        estimates = quantile_sketch.estimate_quantiles(
            quantile_sketch.merge(sketches, keys), keys, lower=0.25, upper=0.75
        )
        return estimates.select(*keys, struct("n", "lower", "upper").alias(level))

    def null_if_too_few_docs(level: str) -> Column:
        return when(col(level)["n"] >= rules.min_documents, col(level))

    # Corpus-level quartiles have only one row per signal, so they are safe to broadcast.
    corpus_quartiles = broadcast(compute_quartiles("of_all", "signal"))
    language_quartiles = compute_quartiles("of_language", "language", "signal").join(
        corpus_quartiles, "signal"
    )
    all_quartiles = skew_aware_join(
        compute_quartiles("own", "language", "source", "signal"),
        language_quartiles,
        ["language", "signal"],
    )
    quartiles = coalesce(
        null_if_too_few_docs("own"), null_if_too_few_docs("of_language"), "of_all"
    )

    def compute_bounds(signal: Signal) -> Column:
        margin = rules.fence_spreads * greatest(
            quartiles["upper"] - quartiles["lower"], lit(signal.least_spread)
        )
        low = quartiles["lower"] - margin if signal.two_sided else lit(0.0)
        bounds = struct(*alias_columns(low=low, high=quartiles["upper"] + margin))
        return F.max(when(col("signal") == signal.name, bounds)).alias(signal.name)

    return all_quartiles.groupBy("language.lang", "source").agg(
        struct(*map(compute_bounds, rules.signals)).alias("fences")
    )


def apply_thresholds(
    metrics: DataFrame, thresholds: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add the ``kept`` flag and ``outliers``, the signals that fall outside the thresholds for the document's group.

    Bounds are inclusive. Groups missing from ``thresholds`` are checked against the base rules only.
    """
    join_key = struct("lang", "source").alias("group")
    keyed_rows = metrics.drop("kept", "outliers").select(
        struct("*").alias("row"), join_key
    )
    joined = skew_aware_join(
        keyed_rows, thresholds.select(join_key, "fences"), ["group"]
    )
    joined = joined.select(
        "row",
        "fences",
        *(f"row.{name}" for name in (*COUNT_COLUMNS, "n_lines", "base_failed")),
    )

    def label_outlier(signal: Signal) -> Column:
        bounds = col("fences")[signal.name]
        return when(~signal.value.between(bounds["low"], bounds["high"]), signal.name)

    outliers = array_compact(array(*map(label_outlier, rules.signals)))
    return joined.select(
        "row.*",
        *alias_columns(
            kept=~col("base_failed") & (size(outliers) == 0), outliers=outliers
        ),
    )


def assess_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``source``, counts and quality flags (no text) for every row, including duplicates."""
    metrics = materialize(
        with_quality_counts(
            docs.select("doc_id", "lang", "source", "text"), rules
        ).drop("text")
    )
    return apply_thresholds(
        metrics, compute_thresholds(sketch_signals(metrics, rules), rules), rules
    )


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass the quality rules, unchanged. Scans the texts twice to avoid shuffling them."""
    metrics = with_quality_counts(
        docs.select(struct("*").alias("doc"), "lang", "source", "text"), rules
    ).drop("text")
    return (
        apply_thresholds(
            metrics, compute_thresholds(sketch_signals(metrics, rules), rules), rules
        )
        .filter("kept")
        .select("doc.*")
    )
