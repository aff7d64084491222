"""Tests that MinHash signatures estimate weighted Jaccard similarity and duplicate groups match an all-pairs reference."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_sorted,
    documents,
    mutate_text,
    generate_words,
    generate_text,
)
from voltwarden.llm import exact_links
from voltwarden.llm.dart_minhash import (
    WeightedSets,
    compute_signatures,
    weighted_jaccard,
    weighted_jaccard_matrix,
    build_weighted_shingles,
)
from voltwarden.llm.near_duplicates import drop_near_duplicates, find_duplicate_groups
from voltwarden.llm.queries import near_duplicate_groups, read_table
from voltwarden.llm.words import mix64


def plain_weights(text):
    words = (text or "").lower().encode().split()
    counts = Counter(
        tuple(words[start : start + 5]) for start in range(max(1, len(words) - 4))
    )
    return {
        shingle: round(16 + 16 * math.log(count)) for shingle, count in counts.items()
    }


def compute_reference_similarity(left, right):
    intersection = sum(
        min(left[shingle], right[shingle]) for shingle in left.keys() & right.keys()
    )
    return intersection and intersection / (
        sum(left.values()) + sum(right.values()) - intersection
    )


def compute_reference_clusters(texts):
    weights, group_ids = list(map(plain_weights, texts)), list(range(len(texts)))
    inverted_index = defaultdict(list)
    for doc_id, shingles in enumerate(weights):
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    for left, right in {
        pair
        for doc_ids in set(map(tuple, inverted_index.values()))
        for pair in combinations(doc_ids, 2)
    }:
        if (
            group_ids[left] != group_ids[right]
            and compute_reference_similarity(weights[left], weights[right]) >= 0.8
        ):
            low, high = sorted((group_ids[left], group_ids[right]))
            group_ids = [
                low if group_id == high else group_id for group_id in group_ids
            ]
    sizes = Counter(group_ids)
    return [
        (doc_id, group_id, sizes[group_id], group_id == doc_id)
        for doc_id, group_id in enumerate(group_ids)
    ]


@pytest.mark.parametrize("size", [1, 12, 30_000])
def test_signature_match_rate_approximates_weighted_jaccard(size):
    np_rng = np.random.default_rng(size)
    elements = mix64(np.arange(size, dtype=np.uint64))
    weights = np_rng.uniform(0.2, 4, (2, size))
    left, right = (
        compute_signatures(WeightedSets(elements, row, np.array([size])), 2_000)[0]
        for row in weights
    )
    assert np.mean(left == right) == pytest.approx(
        weights.min(axis=0).sum() / weights.max(axis=0).sum(), abs=0.04
    )


def test_signatures_are_independent_of_batching(rng):
    texts = [generate_text(rng, count) for count in (0, 3, 5, 40, 900)]
    batched = compute_signatures(build_weighted_shingles(pa.array(texts), 5), 160)
    assert [
        compute_signatures(build_weighted_shingles(pa.array([text]), 5), 160)[
            0
        ].tolist()
        for text in texts
    ] == batched.tolist()


def test_weighted_jaccard_matches_reference(rng):
    left, right = (
        [" ".join(rng.choices("aAb", k=rng.randint(0, 60))) for _ in range(80)]
        for _ in range(2)
    )
    actual = weighted_jaccard(
        build_weighted_shingles(pa.array(left), 5),
        build_weighted_shingles(pa.array(right), 5),
    )
    assert actual.tolist() == [
        compute_reference_similarity(*map(plain_weights, pair))
        for pair in zip(left, right)
    ]


@pytest.mark.parametrize(("rows", "columns"), [(30, 20), (1, 1), (0, 3)])
def test_weighted_jaccard_matrix_matches_reference(rng, monkeypatch, rows, columns):
    monkeypatch.setattr("voltwarden.llm.dart_minhash.MATRIX_COLUMNS", 50)
    left, right = (
        [" ".join(rng.choices("abc", k=rng.randint(0, 200))) for _ in range(n)]
        for n in (rows, columns)
    )
    actual = weighted_jaccard_matrix(
        *(
            build_weighted_shingles(pa.array(side, pa.string()), 5)
            for side in (left, right)
        )
    )
    assert actual.tolist() == [
        [
            compute_reference_similarity(plain_weights(a), plain_weights(b))
            for b in right
        ]
        for a in left
    ]


def generate_near_duplicate_corpus(rng):
    """Generate duplicates of varying similarity, a transitive chain, shared boilerplate, and pairs at and just below the threshold."""
    original = generate_text(rng, 120)
    boilerplate = generate_text(rng, 60)
    chain_words = generate_words(rng, 500)
    texts = [original] * 150 + [
        mutate_text(rng, original, rng.randint(1, 7)) for _ in range(150)
    ]
    texts += [mutate_text(rng, text, 2) for text in texts[150:200]]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 400, 8)]
    texts += [
        f"{boilerplate} {generate_text(rng, rng.randint(3, 30))}" for _ in range(100)
    ]
    at_threshold = generate_words(rng, 104)
    below_threshold = generate_words(rng, 104)
    texts += [
        " ".join(at_threshold),
        " ".join(at_threshold[:84]),
        " ".join(below_threshold),
        " ".join(below_threshold[:83]),
        *EDGE_CASE_TEXTS,
        "ONE",
    ]
    rng.shuffle(texts)
    return texts


def test_groups_match_all_pairs_reference(spark, rng):
    texts = generate_near_duplicate_corpus(rng)
    assert collect_sorted(
        find_duplicate_groups(documents(spark, texts))
    ) == compute_reference_clusters(texts)


def test_groups_match_reference_with_small_tiles_and_no_broadcasts(
    spark, rng, monkeypatch, without_broadcasts
):
    monkeypatch.setattr(exact_links, "MAX_VISITORS", 1)
    monkeypatch.setattr(exact_links, "BLOCK_WEIGHT", 20 * exact_links.LEAST_TEXT_WEIGHT)
    texts = generate_near_duplicate_corpus(rng)
    assert collect_sorted(
        find_duplicate_groups(documents(spark, texts))
    ) == compute_reference_clusters(texts)


@pytest.fixture
def listed_pairs(monkeypatch):
    """Record the number of distinct candidate pairs passed to each ``verify_pairs`` call."""
    counts = []
    original_verify = exact_links.verify_pairs

    def verify_pairs_spy(pairs, *args):
        counts.append(pairs.distinct().count())
        return original_verify(pairs, *args)

    for module in ("exact_links", "near_duplicates"):
        monkeypatch.setattr(f"voltwarden.llm.{module}.verify_pairs", verify_pairs_spy)
    return counts


def test_large_duplicate_group_avoids_all_pairs_comparison(spark, rng, listed_pairs):
    original = generate_text(rng, 300)
    texts = [original, *(mutate_text(rng, original, 1 + i % 12) for i in range(1_800))]
    assert (
        collect_sorted(find_duplicate_groups(documents(spark, texts)))[0].group_size
        > 900
    )
    assert sum(listed_pairs) < 20 * len(texts)


def test_finds_duplicates_among_many_texts_just_below_threshold(
    spark, rng, listed_pairs
):
    base_text = generate_text(rng, 1_000)
    texts = [mutate_text(rng, base_text, 20) for _ in range(1_500)]
    near_duplicates = [mutate_text(rng, text, 15) for text in texts[:40]]
    group_ids = [
        row.group_id
        for row in collect_sorted(
            find_duplicate_groups(documents(spark, [*texts, *near_duplicates]))
        )
    ]
    assert group_ids == [*range(len(texts)), *range(len(near_duplicates))]
    assert sum(listed_pairs) < 40 * len(texts)


def test_deduplication_keeps_one_row_per_group(spark, rng):
    long_text = generate_text(rng, 200_000)
    duplicate_text = generate_text(rng, 50)
    unique_text = generate_text(rng, 50)
    rows = [
        (5, long_text),
        (3, mutate_text(rng, long_text, 100)),
        (7, duplicate_text),
        (7, duplicate_text),
        (None, duplicate_text),
        (7, unique_text),
        (None, "alone"),
    ]
    docs = spark.createDataFrame(
        [(*row, None, None, None) for row in rows], DOCUMENT_SCHEMA
    )
    docs = docs.selectExpr("*", "1 AS kept", "2 AS identity", "3 AS node", "4 AS doc")
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert Counter((row.doc_id, row.text) for row in deduplicated.collect()) == Counter(
        [rows[1], rows[2], rows[5], rows[6]]
    )


def test_empty_input_returns_no_groups(spark):
    assert find_duplicate_groups(documents(spark, [])).collect() == []


def test_sample_corpus_groups_match_reference(spark, small_dir):
    texts = [
        doc.text for doc in collect_sorted(read_table(spark, small_dir, "documents"))
    ]
    assert collect_sorted(
        near_duplicate_groups(spark, small_dir)
    ) == compute_reference_clusters(texts)
