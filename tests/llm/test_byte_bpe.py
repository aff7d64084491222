"""Test that the vectorised BPE encoder matches tiktoken and that decoding restores the original bytes."""

from __future__ import annotations

import hashlib

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import EDGE_CASE_TEXTS, collect_sorted, documents, generate_text
from voltwarden.llm.byte_bpe import SPLIT_PATTERN, ByteBPE, decode, encode
from voltwarden.llm.queries import byte_bpe_round_trip, read_table

SINGLE_BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


def build_tiktoken_encoder(bpe):
    ranks = {token: rank for rank, token in enumerate(bpe.tokens.to_pylist())}
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.fixture(scope="module")
def expected(bpe):
    return build_tiktoken_encoder(bpe)


@settings(deadline=None, max_examples=150, database=None)
@given(
    st.lists(
        st.text(st.characters(exclude_categories=["Cs", "Cn"]))
        | st.text("ab e'\n1", max_size=80),
        max_size=6,
    )
)
def test_arbitrary_text_matches_tiktoken_and_round_trips(bpe, expected, texts):
    ids = bpe.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == list(map(expected, texts))
    assert bpe.decode(ids).to_pylist() == [text.encode() for text in texts]


@pytest.mark.parametrize("length", [2, 4, 5, 33, 511, 512, 513, 20_000])
def test_matches_tiktoken_at_bucket_width_boundaries(bpe, expected, rng, length):
    texts = [
        "a" * length,
        "=" * length,
        "".join(rng.choices("etaoin", k=length)),
        "池" * length,
        " " * length + "x",
    ]
    assert bpe.encode(pa.array(texts)).to_pylist() == list(map(expected, texts))


def test_ties_merge_leftmost_and_in_vocabulary_pieces_skip_merging():
    tiny_bpe = ByteBPE(SINGLE_BYTE_RANKS | {b"aa": 256, b"xyz": 257})
    texts = ["aaa", "aaaaa", "xyz", "xyzx"]
    assert tiny_bpe.encode(pa.array(texts)).to_pylist() == [
        [256, 97],
        [256, 256, 97],
        [257],
        [120, 121, 122, 120],
    ]
    assert tiny_bpe.encode(pa.array(texts)).to_pylist() == list(
        map(build_tiktoken_encoder(tiny_bpe), texts)
    )


def test_rejects_vocabulary_missing_single_bytes():
    with pytest.raises(ValueError, match="256 single bytes"):
        ByteBPE({b"a": 0})


def test_handles_edge_case_rows_and_column_name_collisions(spark, bpe, expected, rng):
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, generate_text(rng, 400_000)]
    docs = documents(spark, texts).selectExpr("*", "'old' AS token_ids", "1 AS decoded")
    rows = collect_sorted(decode(encode(docs, bpe), bpe))
    assert [row.token_ids for row in rows] == [expected(text or "") for text in texts]
    assert [bytes(row.decoded) for row in rows] == [
        (text or "").encode() for text in texts
    ]
    assert decode(encode(docs.limit(0), bpe), bpe).collect() == []


def test_unknown_ids_decode_to_null(spark, bpe):
    id_lists = [None, [], [None], [-1], [10**6], [int(bpe.byte_ids[0xC3])]]
    rows = collect_sorted(
        decode(
            spark.createDataFrame(
                enumerate(id_lists), "doc_id long, token_ids array<int>"
            ),
            bpe,
        )
    )
    assert [row.decoded for row in rows] == [None, b"", None, None, None, b"\xc3"]


def test_sample_corpus_digests_match_reference(spark, small_dir, expected):
    rows = collect_sorted(byte_bpe_round_trip(spark, small_dir))
    for row, doc in zip(
        rows, collect_sorted(read_table(spark, small_dir, "documents")), strict=True
    ):
        ids = expected(doc.text)
        digests = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (",".join(map(str, ids)), doc.text)
        )
        assert tuple(row) == (doc.doc_id, len(ids), *digests)
