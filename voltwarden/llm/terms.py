"""Term features for the toxicity models: whole words, and stems such as ``idio*`` that cover inflected forms.

A term is counted once per distinct matching word, so repeated lines have no effect. Abusive vocabulary is small while a
text's vocabulary grows with length, so long texts are scored in overlapping passages and the most toxic one is used.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, log, rtrim, try_divide, zeroifnull

from voltwarden.llm.batches import (
    sizes_to_offsets,
    segment_indices,
    iter_slices,
    prefetch_batches,
)
from voltwarden.llm.words import Words

STEM_LENGTHS = (3, 4, 5, 6)

# Smoothing added to a text's distinct word count, so that one word in a very short text is not overweighted.
LENGTH_PRIOR = 50

# Long enough to capture most of the words in an abusive section, but short enough that other words don't dilute them.
PASSAGE_WORDS = 1_000

# Cap on the number of matching word forms that one text contributes to a term's counts during mining.
MAX_FORMS = 5

# Minimum log-likelihood ratio for selecting a term. About 1 in 100,000 terms reaches it by chance.
MIN_EVIDENCE = 10.0


def distinct_words(texts: pa.Array) -> Words:
    """Return the distinct normalised words of each text."""
    return Words.normalised(texts).distinct()


def term_match_weight(words: Words) -> np.ndarray:
    """Return the weight of one match in each text: at most 1, decaying with the square root of its vocabulary size."""
    return np.sqrt(LENGTH_PRIOR / (words.sizes + LENGTH_PRIOR))


def find_most_toxic_passages(
    scores: np.ndarray, passage_counts: np.ndarray
) -> np.ndarray:
    """Return the index of each text's top-scoring passage, given ``passage_counts`` per text. Ties go to the first."""
    return np.lexsort((-scores, segment_indices(passage_counts)))[
        sizes_to_offsets(passage_counts)[:-1]
    ]


def _iter_term_forms(vocabulary: pa.Array) -> Iterator[tuple[str, pa.Array]]:
    """Yield ``(suffix, forms)`` for whole words and each stem length. Words shorter than the stem map to an empty string."""
    yield "", vocabulary
    lengths = pc.utf8_length(vocabulary)
    for length in STEM_LENGTHS:
        yield "*", pc.if_else(
            pc.less(lengths, length), "", pc.utf8_slice_codeunits(vocabulary, 0, length)
        )


def find_terms(words: Words, terms: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the index into ``words`` and the index into ``terms`` for every match."""
    term_array = pa.array(terms, pa.string())
    matches = []
    for suffix, forms in _iter_term_forms(words.vocabulary):
        lookup_terms = pc.if_else(
            pc.equal(pc.ends_with(term_array, "*"), bool(suffix)),
            pc.utf8_rtrim(term_array, "*"),
            None,
        )
        term_idx = (
            pc.index_in(forms, lookup_terms).fill_null(-1).to_numpy()[words.codes]
        )
        matches.append((np.flatnonzero(term_idx >= 0), term_idx[term_idx >= 0]))
    word_indices, term_indices = map(np.concatenate, zip(*matches))
    return word_indices, term_indices


def mine_toxic_terms(examples: DataFrame, max_terms: int) -> list[str]:
    """Return the terms most indicative of toxicity, strongest first. ``examples`` has ``text`` and ``toxic`` (0 to 1).

    A term qualifies if it occurs mostly in toxic texts, appears in at least two, and is statistically significant. Of
    overlapping terms only the top-scoring one is kept, so a stem replaces its words only if it scores higher.
    """
    length = F.length("text") + 1
    base_rate = examples.agg(
        try_divide(F.sum(length * col("toxic")), F.sum(length))
    ).first()[0]
    if base_rate is None or not 0 < base_rate < 1:
        return []
    count_columns = ("toxic_docs", "toxic_forms", "clean_forms")
    schema = ", ".join(["term string", *(f"{name} double" for name in count_columns)])
    counts = examples.select("text", col("toxic").cast("double")).mapInArrow(
        _count_terms, schema
    )
    counts = counts.groupBy("term").agg(
        *(F.sum(name).alias(name) for name in count_columns)
    )
    total_forms = col("toxic_forms") + col("clean_forms")

    def compute_log_likelihood_ratio(name: str, expected_rate: float) -> Column:
        return zeroifnull(col(name) * log(col(name) / (total_forms * expected_rate)))

    score = F.round(
        compute_log_likelihood_ratio("toxic_forms", base_rate)
        + compute_log_likelihood_ratio("clean_forms", 1 - base_rate),
        6,
    )
    candidates = counts.filter(
        (col("toxic_forms") > max(base_rate, 0.5) * total_forms)
        & (F.round("toxic_docs") >= 2)
    )
    longest_first = F.length(rtrim("term", lit("*"))).desc()
    top_terms = (
        candidates.filter(score >= MIN_EVIDENCE)
        .orderBy(score.desc(), longest_first, "term")
        .limit(max_terms)
    )
    selected: list[str] = []
    for term in (row.term for row in top_terms.collect()):
        if not any(
            _stem_matches(term, other) or _stem_matches(other, term)
            for other in selected
        ):
            selected.append(term)
    return selected


def _stem_matches(stem: str, term: str) -> bool:
    return stem.endswith("*") and term.startswith(stem[:-1])


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in prefetch_batches(batches):
        for row_slice in iter_slices(batch["text"], max_items=2 << 20):
            words, labels = (
                distinct_words(batch["text"][row_slice]),
                batch["toxic"][row_slice].to_numpy(),
            )
            yield from (
                _count_terms_for_form(words, labels, *form)
                for form in _iter_term_forms(words.vocabulary)
            )


def _count_terms_for_form(
    words: Words, labels: np.ndarray, suffix: str, forms: pa.Array
) -> pa.RecordBatch:
    encoded = forms.dictionary_encode()
    pairs, form_counts = np.unique(
        words.owners() << 32 | encoded.indices.to_numpy()[words.codes],
        return_counts=True,
    )
    term_ids = pairs & 0xFFFFFFFF
    toxicity = labels[pairs >> 32]
    form_counts = np.minimum(form_counts, MAX_FORMS)
    weights = {
        "toxic_docs": toxicity,
        "toxic_forms": toxicity * form_counts,
        "clean_forms": (1 - toxicity) * form_counts,
    }
    sums = {
        name: np.bincount(term_ids, values, len(encoded.dictionary)).astype(float)
        for name, values in weights.items()
    }
    terms = pc.binary_join_element_wise(encoded.dictionary, suffix, "")
    return pa.record_batch({"term": terms, **sums}).filter(
        pc.not_equal(encoded.dictionary, "")
    )
