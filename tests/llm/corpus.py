"""Helpers that build synthetic text and document DataFrames for the corpus tests."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Edge cases for splitting, slicing and encoding.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n\t \x0b\x0c\r",
    "one",
    "  padded   twice  ",
    "nul\0inside and a no-break\xa0space",
    "naïve Straße İstanbul ΟΔΟΣ é",
    "电池 温度 过高 👩‍🔧 𝒜",
    "it's 3,141.59 they'll <|endoftext|> \\ '",
]


def generate_words(rng: random.Random, count: int, length: int = 5) -> list[str]:
    return [
        "".join(rng.choices("bdgjkmnpqvwxz", k=length + rng.randint(-1, 1)))
        for _ in range(count)
    ]


def generate_text(rng: random.Random, count: int, length: int = 5) -> str:
    return " ".join(generate_words(rng, count, length))


def mutate_text(rng: random.Random, text: str, num_changes: int) -> str:
    words = text.split()
    for index in rng.sample(range(len(words)), num_changes):
        words[index] = generate_text(rng, 1, 8)
    return " ".join(words)


def documents(
    spark: SparkSession,
    texts: Iterable[str | None],
    lang: str = "en",
    source: str = "web",
) -> DataFrame:
    rows = [
        (doc_id, text, lang, source, len(text or ""))
        for doc_id, text in enumerate(texts)
    ]
    return spark.createDataFrame(rows, DOCUMENT_SCHEMA)


def collect_sorted(df: DataFrame, key: str = "doc_id") -> list:
    return sorted(df.collect(), key=lambda row: row[key])
