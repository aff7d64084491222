"""Tests for license detection at any offset, in edited text, and between similar licenses."""

from __future__ import annotations

import re
from collections import Counter

import pyarrow as pa
import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, collect_sorted, documents, generate_text
from voltwarden.llm.license_templates import (
    BSD_GRANT,
    MIT_GRANT,
    Template,
    standard_templates,
)
from voltwarden.llm.licenses import (
    MIN_WINDOW_SIMILARITY,
    ROWS_PER_BAND,
    LicenseIndex,
    scan_licenses,
)
from voltwarden.llm.queries import document_licenses, read_table


@pytest.fixture(scope="module")
def index():
    return LicenseIndex()


def tokenize_words(text):
    return re.findall(r"[^\W_]+", text.lower())


def shingles(text):
    words = tokenize_words(text)
    return Counter(zip(words, words[1:], words[2:]))


def containment(template_shingles, doc_shingles):
    return (template_shingles & doc_shingles).total() / template_shingles.total()


def test_lsh_bands_meet_false_negative_bound(index):
    assert (1 - MIN_WINDOW_SIMILARITY**ROWS_PER_BAND) ** index.bands <= 1e-3


@pytest.mark.parametrize(("before", "after"), [(0, 0), (0, 40), (37, 0), (1_001, 500)])
def test_each_template_matches_only_its_own_license(index, rng, before, after):
    templates = standard_templates()
    actual = index.scan(
        pa.array(
            [
                f"{generate_text(rng, before)} {t.text.upper()}\n{generate_text(rng, after)}"
                for t in templates
            ]
        )
    )
    assert [
        [tuple(match.values()) for match in matches] for matches in actual.to_pylist()
    ] == [
        [
            (
                template.license,
                template.terms,
                1.0,
                before,
                len(tokenize_words(template.text)),
            )
        ]
        for template in templates
    ]


def test_edited_licenses_match_iff_containment_meets_threshold(rng):
    texts = []
    for _ in range(400):
        words = tokenize_words(MIT_GRANT)
        for _ in range(rng.randint(1, 10)):
            position = rng.randrange(len(words))
            words[position : position + rng.randint(0, 1)] = generate_text(
                rng, rng.randint(0, 2)
            ).split()
        texts.append(
            f"{generate_text(rng, rng.randint(0, 90))} {' '.join(words)} {generate_text(rng, rng.randint(0, 90))}"
        )
    scores = [containment(shingles(MIT_GRANT), shingles(text)) for text in texts]
    actual = (
        LicenseIndex([Template("MIT", "permissive", MIT_GRANT)])
        .scan(pa.array(texts))
        .to_pylist()
    )
    assert [[match["containment"] for match in matches] for matches in actual] == [
        [s] * (s >= 0.8) for s in scores
    ]
    assert min(scores) < 0.8


def test_scattered_phrases_do_not_match(index, rng):
    scattered = " ".join(
        f"{' '.join(shingle)} {generate_text(rng, 30)}"
        for shingle in shingles(MIT_GRANT)
    )
    assert index.scan(pa.array([scattered, "All rights", "reserved"])).to_pylist() == [
        [],
        [],
        [],
    ]


def test_scan_handles_edge_cases_and_reports_strictest_terms(spark, rng):
    expected_by_text = {
        f"All rights reserved. {BSD_GRANT}": (
            ["BSD-2-Clause", "LicenseRef-All-Rights-Reserved"],
            "permissive",
        ),
        "Code: the MIT License. Art: CC BY-NC 4.0. Font: the MIT license": (
            ["CC-BY-NC-4.0", "MIT"],
            "noncommercial",
        ),
        f"{generate_text(rng, 300_000)} # SPDX-License-Identifier: GPL-2.0": (
            ["GPL-2.0"],
            "copyleft",
        ),
        "All rights reserved. "
        * 2_000: (["LicenseRef-All-Rights-Reserved"], "reserved"),
    }
    docs = documents(spark, [*expected_by_text, *EDGE_CASE_TEXTS * 2]).selectExpr(
        "*", "1 AS licenses", "2 AS license_matches"
    )
    actual = [
        (row.licenses, row.license_terms) for row in collect_sorted(scan_licenses(docs))
    ]
    assert actual == [
        *expected_by_text.values(),
        *[([], None)] * 2 * len(EDGE_CASE_TEXTS),
    ]
    assert scan_licenses(docs.limit(0)).collect() == []


def test_sample_corpus_licenses_match_brute_force(spark, small_dir):
    templates = [
        (template.license, shingles(template.text)) for template in standard_templates()
    ]
    expected = [
        sorted(
            {
                name
                for name, template_shingles in templates
                if containment(template_shingles, doc_shingles) >= 0.8
            }
        )
        for doc_shingles in (
            shingles(doc.text)
            for doc in collect_sorted(read_table(spark, small_dir, "documents"))
        )
    ]
    assert [
        row.licenses for row in collect_sorted(document_licenses(spark, small_dir))
    ] == expected
    assert any(expected)
