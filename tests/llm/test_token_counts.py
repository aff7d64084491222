"""Tests that histogram-based token statistics match those computed from individual document lengths."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, collect_sorted, documents, generate_text
from voltwarden.llm import tokenizing
from voltwarden.llm.queries import read_table, token_length_profile
from voltwarden.llm.token_counts import (
    compute_length_histogram,
    compute_length_profile,
    compute_length_quantiles,
    compute_truncation_totals,
)


def assert_profile(profile, lengths):
    rows = collect_sorted(profile, "n_tokens")
    assert [row.n_tokens for row in rows] == sorted({0, *lengths})
    assert [row.next_length for row in rows] == [*sorted({0, *lengths})[1:], None]
    for row in rows:
        longer = [length for length in lengths if length > row.n_tokens]
        assert row.n_docs == lengths.count(row.n_tokens)
        assert (row.longer_docs, row.longer_tokens) == (len(longer), sum(longer))
        assert (row.total_docs, row.total_tokens) == (len(lengths), sum(lengths))
        assert row.truncated_tokens == sum(
            min(length, row.n_tokens) for length in lengths
        )
        assert row.quantile == (
            pytest.approx(1 - len(longer) / len(lengths)) if lengths else None
        )


def test_sample_corpus_profile_matches_reference(spark, small_dir, library_ids):
    lengths = [
        len(library_ids(doc.text))
        for doc in read_table(spark, small_dir, "documents").collect()
    ]
    assert_profile(token_length_profile(spark, small_dir), lengths)


def test_profile_handles_edge_cases_and_arbitrary_context_limits(
    spark, word_tokenizer, library_ids, rng
):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        generate_text(rng, 3_000),
        generate_text(rng, 30_000),
    ]
    lengths = [len(library_ids(text)) for text in texts]
    docs = documents(spark, texts).selectExpr("*", "'old' AS n_tokens", "3 AS n_docs")
    profile = compute_length_profile(compute_length_histogram(docs, word_tokenizer))
    assert_profile(profile, lengths)
    limits = [0, 1, 7, 4096, 20_000, 10**9]
    actual = collect_sorted(compute_truncation_totals(profile, limits), "context_limit")
    assert [(row.longer_docs, row.truncated_tokens) for row in actual] == [
        (
            sum(length > limit for length in lengths),
            sum(min(length, limit) for length in lengths),
        )
        for limit in limits
    ]


def test_merged_histograms_give_exact_quantiles(spark):
    histogram = spark.createDataFrame(
        [(100 * i, 1) for i in range(1, 51)], "n_tokens long, n_docs long"
    )
    actual = compute_length_quantiles(
        compute_length_profile(histogram.union(histogram)), [0, 0.14, 0.141, 0.5, 1]
    )
    assert dict(actual.collect()) == {0: 100, 0.14: 700, 0.141: 800, 0.5: 2500, 1: 5000}


def test_empty_input_returns_zero_totals(spark, bpe):
    profile = compute_length_profile(
        compute_length_histogram(documents(spark, []), bpe)
    )
    assert_profile(profile, [])
    assert compute_truncation_totals(profile, [512]).first().truncated_tokens == 0
    assert compute_length_quantiles(profile, [0.5]).collect() == []


@pytest.mark.parametrize("memory", [0, 1 << 20])
def test_per_word_encoding_matches_full_text_encoding(
    word_tokenizer, library_ids, monkeypatch, memory
):
    monkeypatch.setattr(tokenizing, "MAX_REMEMBERED_BYTES", memory)
    texts = [text or "" for text in EDGE_CASE_TEXTS] + [
        " ́a  b\x85c\x1cd",
        "one ONE one",
    ]
    for batch in (texts[:6], texts, texts[::-1]):
        assert word_tokenizer.encode(pa.array(batch)).to_pylist() == list(
            map(library_ids, batch)
        )


def test_plain_character_encoding_matches_library_without_fallback(
    word_tokenizer, library_ids, rng
):
    characters = pa.array(map(chr, range(0xD800)))
    plain_chars = characters.filter(
        pc.match_substring_regex(characters, tokenizing.PLAIN_WORD_PATTERN)
    ).to_pylist()
    texts = [
        f"{character} a{character}1{character}{character}!" for character in plain_chars
    ]
    texts += [
        "".join(rng.choices(plain_chars[:700] + [*"e'sdt"] * 200, k=40))
        for _ in range(2_000)
    ] + ["ab" * 3_000]
    assert word_tokenizer.encode(pa.array(texts)).to_pylist() == list(
        map(library_ids, texts)
    )
    assert word_tokenizer.library is None


def test_rejects_vocabulary_that_preserves_whitespace():
    with pytest.raises(ValueError, match="white space"):
        tokenizing.WordTokenizer(tokenizing.get_vocabulary_path("byte_bpe_50k.json"))
