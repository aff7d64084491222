"""Tests that sequence packing places each token exactly once, leaves no gaps, and achieves high utilization."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import DOCUMENT_SCHEMA, EDGE_CASE_TEXTS, documents, generate_text
from voltwarden.llm.packing import (
    PackingSettings,
    assemble_sequences,
    first_fit,
    pack,
    pack_pieces,
)
from voltwarden.llm.queries import packed_pieces, read_table
from voltwarden.session import new_scratch_path

SMALL_PACKING_CONFIG = PackingSettings(end_id=2, capacity=48, pieces_per_group=40)


def get_validated_sequence_lengths(pieces, capacity):
    """Return each sequence's length after asserting that its pieces are contiguous and fit within ``capacity``."""
    lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id] and piece.length > 0
        lengths[piece.sequence_id] += piece.length
    assert max(lengths.values()) <= capacity
    return lengths


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 20), max_size=70))
def test_first_fit_matches_linear_scan(sizes):
    bin_loads, expected = [0] * len(sizes), []
    for size in sizes:
        bin_index = next(i for i, load in enumerate(bin_loads) if load + size <= 20)
        expected.append([bin_index, bin_loads[bin_index]])
        bin_loads[bin_index] += size
    assert first_fit(sizes, 20).tolist() == expected


def test_first_fit_rejects_oversized_piece():
    with pytest.raises(ValueError, match="does not fit"):
        first_fit([21], 20)


def test_packs_longest_pieces_first(spark):
    rows = [(doc_id, 0, size) for doc_id, size in enumerate([3, 7, 5, 5, 2])]
    pieces = spark.createDataFrame(rows, "doc_id long, start long, length long")
    packed = sorted(
        pack_pieces(pieces, PackingSettings(end_id=2, capacity=10)).collect()
    )
    assert [(piece.sequence_id, piece.offset) for piece in packed] == [
        (0, 7),
        (0, 0),
        (1, 0),
        (1, 5),
        (2, 0),
    ]


def test_documents_round_trip_through_packed_sequences(
    spark, word_tokenizer, library_ids, rng
):
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 47,
        "a " * 48,
        generate_text(rng, 2_000),
        *(generate_text(rng, rng.randint(1, 20)) for _ in range(60)),
    ]
    docs = documents(spark, texts).selectExpr(
        "*", "1 AS start", "2 AS length", "3 AS pieces", "4 AS sequence_id"
    )
    packed = pack(docs, word_tokenizer, SMALL_PACKING_CONFIG)
    lengths = get_validated_sequence_lengths(packed.collect(), 48)
    recovered = defaultdict(dict)
    for sequence in assemble_sequences(
        packed, SMALL_PACKING_CONFIG, pad_id=70_000
    ).collect():
        ids = np.frombuffer(sequence.ids, "<u4").tolist()
        assert sequence.n_tokens == lengths[sequence.sequence_id]
        padding = 0 if sequence.n_tokens.bit_count() == 1 else 48 - sequence.n_tokens
        assert ids[sequence.n_tokens :] == [70_000] * padding
        for piece in sequence.pieces:
            recovered[piece.doc_id].update(
                enumerate(ids[piece.offset : piece.offset + piece.length], piece.start)
            )
    assert recovered == {
        doc_id: dict(enumerate([*library_ids(text), 2]))
        for doc_id, text in enumerate(texts)
    }
    assert sorted(
        pack(docs.repartition(3), word_tokenizer, SMALL_PACKING_CONFIG).collect()
    ) == sorted(packed.collect())


def test_duplicate_rows_do_not_skew_packing_groups(spark, word_tokenizer):
    rows = [(None, "same", None, None, None)] * 400 + [
        (doc_id, "other", None, None, None) for doc_id in range(400)
    ]
    pieces = pack(
        spark.createDataFrame(rows, DOCUMENT_SCHEMA),
        word_tokenizer,
        SMALL_PACKING_CONFIG,
    ).collect()
    assert sum(get_validated_sequence_lengths(pieces, 48).values()) == 1600
    assert max(Counter(piece.sequence_id % 20 for piece in pieces).values()) <= 80


def test_staged_token_ids_are_compressed_on_disk(spark):
    ids = np.random.default_rng(7).integers(49_000, size=(200, 2_000)).astype("<u4")
    rows = [
        (doc_id, 0, len(piece), piece.tobytes()) for doc_id, piece in enumerate(ids)
    ]
    pieces = spark.createDataFrame(
        rows, "doc_id long, start long, length long, ids binary"
    )
    new_scratch_path(spark)
    checkpoint_dir = Path(spark.sparkContext.getCheckpointDir().removeprefix("file:"))
    existing_files = set(checkpoint_dir.rglob("part-*"))
    packed = pack_pieces(pieces, PackingSettings(end_id=2))
    assert (
        0
        < sum(
            file.stat().st_size
            for file in set(checkpoint_dir.rglob("part-*")) - existing_files
        )
        < 0.7 * ids.nbytes
    )
    assert sorted(map(tuple, packed.select(pieces.columns).collect())) == rows


def test_empty_input_returns_no_pieces(spark, word_tokenizer):
    assert (
        pack(documents(spark, []), word_tokenizer, SMALL_PACKING_CONFIG).collect() == []
    )


def test_sample_corpus_packs_losslessly_with_high_utilization(
    spark, small_dir, library_ids
):
    ids = {
        doc.doc_id: [*library_ids(doc.text), 2]
        for doc in read_table(spark, small_dir, "documents").collect()
    }
    pieces = sorted(packed_pieces(spark, small_dir).collect())
    token_counts = Counter()
    for piece in pieces:
        assert (piece.start, piece.doc_tokens) == (
            token_counts[piece.doc_id],
            len(ids[piece.doc_id]),
        )
        assert piece.ids_crc32 == zlib.crc32(
            np.array(ids[piece.doc_id][piece.start :][: piece.length], "<u4")
        )
        token_counts[piece.doc_id] += piece.length
    assert token_counts == {doc_id: len(tokens) for doc_id, tokens in ids.items()}
    assert (
        token_counts.total()
        / (4096 * len(get_validated_sequence_lengths(pieces, 4096)))
        > 0.99
    )
