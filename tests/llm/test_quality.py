"""Tests that quality counts match a reference implementation and thresholds adapt to each language and source."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_sorted,
    documents,
    generate_text,
)
from voltwarden.llm import quantile_sketch
from voltwarden.llm.quality import (
    COUNT_COLUMNS,
    assess_quality,
    drop_low_quality,
    with_quality_counts,
)
from voltwarden.llm.queries import quality_verdicts, read_table

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def plain_counts(text):
    words = WORD_PATTERN.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeated_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    base_failed = len(words) < 50 or 100 * n_repeated_words > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated_words,
        base_failed,
    )


def counts_of(row):
    return tuple(row[name] for name in (*COUNT_COLUMNS, "base_failed"))


def test_counts_match_reference_for_edge_case_and_random_texts(spark, rng):
    repeated_prefix = " ".join([generate_text(rng, 15)] * 2)
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c",
        "a b c",
        "a a a a",
        "x\n x\nx\r\n \n \nx",
        generate_text(rng, 49),
        generate_text(rng, 50),
    ]
    texts += [
        f"{repeated_prefix} {generate_text(rng, 30)}",
        f"{repeated_prefix} {generate_text(rng, 29)}",
        generate_text(rng, 300_000, 2),
    ]
    texts += [
        "".join(rng.choices("ab#é \n\t\r", k=rng.randint(0, 400))) for _ in range(200)
    ]
    docs = documents(spark, texts).selectExpr(
        "*", "'old' AS n_words", "0 AS base_failed"
    )
    assert list(map(counts_of, collect_sorted(with_quality_counts(docs)))) == list(
        map(plain_counts, texts)
    )


def test_merged_sketch_quantiles_are_within_relative_error(spark):
    values = np.concatenate(
        [np.zeros(300), np.random.default_rng(1).lognormal(size=2_700)]
    )
    rows = [("all", i % 7, float(value)) for i, value in enumerate(values)]
    rows = spark.createDataFrame(rows, "key string, part int, v double")
    merged = quantile_sketch.merge(
        quantile_sketch.sketch(rows, ["key", "part"], "v"), ["key"]
    )
    actual = quantile_sketch.estimate_quantiles(
        merged, ["key"], low=0.05, middle=0.5, high=0.99
    ).first()
    expected = np.quantile(values, [0.05, 0.5, 0.99], method="inverted_cdf")
    assert tuple(actual)[1:] == pytest.approx(
        (3_000, *expected), rel=quantile_sketch.RELATIVE_ERROR
    )


def test_outlier_thresholds_depend_on_language_and_source(
    spark, rng, without_broadcasts
):
    def generate_code_text():
        return " ".join(
            word + "&" * (i % 2)
            for i, word in enumerate(generate_text(rng, 60).split())
        )

    rows = [(generate_text(rng, 60), "en", "news") for _ in range(700)] + [
        (generate_code_text(), "en", None) for _ in range(120)
    ]
    rows += [(generate_text(rng, 60, 11), None, "news") for _ in range(120)]
    cases = {
        (generate_code_text(), "en", "news"): ["symbols"],
        (generate_code_text(), "en", None): [],
        (generate_code_text(), "en", "a source too small for its own fences"): [
            "symbols"
        ],
        (generate_text(rng, 60, 11), "en", "news"): ["word_length"],
        (generate_text(rng, 60, 11), None, "a source too small for its own fences"): [],
        (generate_text(rng, 60), None, "news"): ["word_length"],
        (generate_text(rng, 60, 11), "a language too small", "news"): ["word_length"],
        (generate_text(rng, 200) + "\nshare this page" * 6, "en", "news"): [
            "duplicate_lines"
        ],
    }
    docs = spark.createDataFrame(
        [(doc_id, *row, 0) for doc_id, row in enumerate([*cases, *rows])],
        DOCUMENT_SCHEMA,
    )
    actual = [(row.kept, row.outliers) for row in collect_sorted(assess_quality(docs))]
    assert actual == [(not outliers, outliers) for outliers in cases.values()] + [
        (True, [])
    ] * len(rows)


def test_filtering_preserves_columns_and_duplicate_rows(spark, rng):
    valid_row = (None, generate_text(rng, 80), None, None, None)
    extra_columns = [
        "'x' AS kept",
        "1 AS n_words",
        "2 AS group",
        "3 AS row",
        "4 AS doc",
        "5 AS fences",
        "6 AS `a.b`",
    ]
    docs = spark.createDataFrame(
        [valid_row, valid_row, (1, None, "en", "web", 0)], DOCUMENT_SCHEMA
    ).selectExpr("*", *extra_columns)
    assert drop_low_quality(docs).collect() == docs.filter("doc_id IS NULL").collect()
    assert drop_low_quality(docs).columns == docs.columns
    assert assess_quality(docs.limit(0)).collect() == []


def test_sample_corpus_filtering_agrees_with_quality_labels(spark, small_dir):
    rows = collect_sorted(quality_verdicts(spark, small_dir))
    docs = collect_sorted(read_table(spark, small_dir, "documents"))
    assert list(map(counts_of, rows)) == [plain_counts(doc.text) for doc in docs]
    quality_labels = {
        label.doc_id: label.quality == 1
        for label in read_table(spark, small_dir, "labels").collect()
    }
    agreement = [
        row.kept == quality_labels[row.doc_id]
        for row in rows
        if row.doc_id in quality_labels and not row.base_failed
    ]
    assert np.mean(agreement) > 0.99
    assert not any(row.kept for row in rows if row.base_failed)
