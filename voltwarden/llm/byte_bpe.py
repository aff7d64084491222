"""Vectorised byte-level BPE encoding and decoding.

A regex pre-tokenizes each text into pieces. A slice's distinct pieces are bucketed by length into padded matrices.
Each iteration merges the leftmost lowest-rank pair in every row and compacts it, until no mergeable pairs remain.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterable, Iterator, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from voltwarden.llm.batches import (
    to_binary_array,
    to_list_array,
    to_struct_array,
    flatten_string_bytes,
    concat_lists,
    list_sizes,
    map_slices,
    sizes_to_offsets,
    positions_in_segments,
    segment_sums,
    sanitize_text,
)
from voltwarden.llm.words import GOLDEN_RATIO_64, Words

# The split pattern that the GPT-2 family of vocabularies was trained with.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Matrix width per bucket. Each merge takes one iteration, so the rare longer pieces are merged with a heap instead.
BUCKET_WIDTHS = (4, 6, 8, 10, 12, 16, 24, 32, 64, 128, 256, 512)

# Larger slices contain more duplicate pieces, which only need to be merged once.
SLICE_BYTES = 2 << 20

# Sentinel for padding in a token matrix and for the rank of a pair that cannot be merged.
NO_TOKEN = np.iinfo(np.int32).max


class MergeRankTable:
    """An open-addressing hash table mapping a token pair to its merged token id, which is also the merge rank."""

    def __init__(self, merges: Iterable[tuple[int, int, int]]):
        pair_ranks = {left << 32 | right: rank for left, right, rank in merges}
        self.bits = (4 * len(pair_ranks) + 1).bit_length()
        self.keys = np.full(1 << self.bits, -1, np.int64)
        self.ranks = np.full(1 << self.bits, NO_TOKEN, np.int32)
        keys = np.fromiter(pair_ranks, np.int64)
        ranks = np.fromiter(pair_ranks.values(), np.int32)
        slots = self._home(keys)
        while len(keys):
            is_free = self.keys[slots] == -1
            self.keys[slots[is_free]] = keys[is_free]
            inserted = self.keys[slots] == keys
            self.ranks[slots[inserted]] = ranks[inserted]
            keys = keys[~inserted]
            ranks = ranks[~inserted]
            slots = (slots[~inserted] + 1) % len(self.keys)

    def _home(self, keys: np.ndarray) -> np.ndarray:
        return (keys.view(np.uint64) * GOLDEN_RATIO_64 >> (64 - self.bits)).view(
            np.int64
        )

    def lookup(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each pair, or ``NO_TOKEN`` if it cannot be merged."""
        keys = (left.astype(np.int64) << 32 | right).ravel()
        slots = self._home(keys)
        stored_keys = self.keys[slots]
        collisions = np.flatnonzero((stored_keys != keys) & (stored_keys != -1))
        while len(collisions):
            slots[collisions] = (slots[collisions] + 1) % len(self.keys)
            stored_keys = self.keys[slots[collisions]]
            collisions = collisions[
                (stored_keys != keys[collisions]) & (stored_keys != -1)
            ]
        return self.ranks[slots].reshape(left.shape)

    def as_dict(self) -> dict[int, int]:
        """Return the table as a dict keyed by ``left << 32 | right``, for scalar lookups."""
        occupied = self.keys != -1
        return dict(zip(self.keys[occupied].tolist(), self.ranks[occupied].tolist()))


def merge_rows(tokens: np.ndarray, merge_table: MergeRankTable) -> np.ndarray:
    """Apply BPE merges to each row of a padded matrix until none remain. The result is padded to the same shape."""
    merged = np.full_like(tokens, NO_TOKEN)
    rows = np.arange(len(tokens))
    # Pad one column on each side so that every pair has two neighbours.
    tokens = np.pad(tokens, ((0, 0), (1, 1)), constant_values=NO_TOKEN)
    ranks = merge_table.lookup(tokens[:, :-1], tokens[:, 1:])
    while len(rows):
        pos = ranks.argmin(axis=1)
        min_rank = ranks[np.arange(len(rows)), pos]
        active = min_rank != NO_TOKEN
        merged[rows[~active], : tokens.shape[1] - 2] = tokens[~active, 1:-1]
        rows = rows[active]
        tokens = tokens[active]
        ranks = ranks[active]
        pos = pos[active]
        min_rank = min_rank[active]

        before_merge = np.arange(ranks.shape[1]) < pos[:, None]
        tokens = np.where(before_merge, tokens[:, :-1], tokens[:, 1:])
        ranks = np.where(before_merge[:, :-1], ranks[:, :-1], ranks[:, 1:])
        row_idx = np.arange(len(rows))
        tokens[row_idx, pos] = min_rank
        ranks[row_idx, pos - 1] = merge_table.lookup(tokens[row_idx, pos - 1], min_rank)
        ranks[row_idx, pos] = merge_table.lookup(min_rank, tokens[row_idx, pos + 1])
    return merged


def merge_long_piece(tokens: list[int], pair_ranks: Mapping[int, int]) -> list[int]:
    """Merge one piece in O(n log n) time, in the same order as ``merge_rows``. Removed tokens become ``NO_TOKEN``."""
    end = len(tokens)
    tokens = [*tokens, NO_TOKEN]
    prev_pos = list(range(-1, end))
    next_pos = [*range(1, end + 1), end]

    def iter_candidates(*positions: int) -> Iterator[tuple[int, int]]:
        for pos in positions:
            if (
                rank := pair_ranks.get(tokens[pos] << 32 | tokens[next_pos[pos]])
            ) is not None:
                yield rank, pos

    heap = sorted(iter_candidates(*range(end)))
    while heap:
        rank, pos = heapq.heappop(heap)
        if (rank, pos) in iter_candidates(pos):
            right_pos = next_pos[pos]
            tokens[pos], tokens[right_pos] = rank, NO_TOKEN
            next_pos[pos] = next_pos[right_pos]
            prev_pos[next_pos[pos]] = pos
            for candidate in iter_candidates(prev_pos[pos], pos):
                heapq.heappush(heap, candidate)
    return tokens[:end]


def merge_pieces(
    tokens: np.ndarray, sizes: np.ndarray, merge_table: MergeRankTable
) -> pa.ListArray:
    """Apply BPE merges to consecutive pieces of ``sizes`` tokens each, using one matrix per length bucket."""
    # Copy the input because each piece is overwritten in place with its result.
    tokens = tokens.copy()
    starts = sizes_to_offsets(sizes)[:-1]
    buckets = np.where(sizes > 1, np.searchsorted(BUCKET_WIDTHS, sizes), -1)
    for bucket, width in enumerate(BUCKET_WIDTHS):
        piece_idx = np.flatnonzero(buckets == bucket)
        token_mask = np.arange(width) < sizes[piece_idx, None]
        positions = (starts[piece_idx, None] + np.arange(width))[token_mask]
        matrix = np.full(token_mask.shape, NO_TOKEN, np.int32)
        matrix[token_mask] = tokens[positions]
        tokens[positions] = merge_rows(matrix, merge_table)[token_mask]

    if len(long_pieces := np.flatnonzero(buckets == len(BUCKET_WIDTHS))):
        pair_ranks = merge_table.as_dict()
        for start, size in zip(starts[long_pieces], sizes[long_pieces]):
            tokens[start : start + size] = merge_long_piece(
                tokens[start : start + size].tolist(), pair_ranks
            )

    is_token = tokens != NO_TOKEN
    return to_list_array(tokens[is_token], segment_sums(is_token, sizes))


class ByteBPE:
    """A byte-level BPE tokenizer in which a token's id is also its merge rank. It has no special tokens.

    Token ids match tiktoken's. Letter and digit classes follow the Unicode version that ``regex`` supports.
    """

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        if sorted(ranks.values()) != list(range(len(ranks))) or any(
            bytes([byte]) not in ranks for byte in range(256)
        ):
            raise ValueError(
                "A vocabulary needs all 256 single bytes, and ranks from 0 without gaps."
            )
        self.pattern = regex.compile(pattern)
        self.tokens = pa.array(sorted(ranks, key=ranks.get), pa.binary())
        self.byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self.pairs = MergeRankTable(
            (ranks[token[:split]], ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        )

    @classmethod
    def from_file(cls, path: str | Path, pattern: str = SPLIT_PATTERN) -> ByteBPE:
        """Load a rank file in which each line holds a base64-encoded token and its rank."""
        lines = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids. Texts must not be null."""
        matches = [
            self.pattern.findall(text, concurrent=False) for text in texts.to_pylist()
        ]
        pieces = Words.of_lists(pa.array(matches, pa.list_(pa.string())))
        return concat_lists(
            self._encode_pieces(pieces.vocabulary).take(pieces.codes), pieces.sizes
        )

    def _encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        data, sizes = flatten_string_bytes(pieces)
        # A piece found in the vocabulary maps directly to that token, even if merges would not produce it.
        piece_ids = np.repeat(
            pc.index_in(pieces.cast(pa.binary()), self.tokens)
            .fill_null(NO_TOKEN)
            .to_numpy(),
            sizes,
        )
        keep_mask = (piece_ids == NO_TOKEN) | (positions_in_segments(sizes) == 0)
        tokens = np.where(piece_ids == NO_TOKEN, self.byte_ids[data], piece_ids)
        return merge_pieces(
            tokens[keep_mask], segment_sums(keep_mask, sizes), self.pairs
        )

    def decode(self, ids: pa.ListArray) -> pa.BinaryArray:
        """Decode each list of ids to bytes, or to null if the list is null or contains a null or unknown id."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        sizes = list_sizes(ids)
        is_unknown = (flat_ids < 0) | (flat_ids >= len(self.tokens))
        data, token_sizes = flatten_string_bytes(
            self.tokens.take(np.where(is_unknown, 0, flat_ids))
        )
        is_valid = pc.and_(
            ids.is_valid(), pa.array(segment_sums(is_unknown, sizes) == 0)
        )
        return pc.if_else(
            is_valid, to_binary_array(data, segment_sums(token_sizes, sizes)), None
        )


def encode(docs: DataFrame, bpe: ByteBPE, text_col: Column | str = "text") -> DataFrame:
    """Add or replace the ``token_ids`` column without a shuffle. Null and empty texts produce an empty array."""
    return docs.withColumn(
        "token_ids",
        map_slices(
            bpe.encode, "array<int>", sanitize_text(text_col), max_items=SLICE_BYTES
        ),
    )


def decode(docs: DataFrame, bpe: ByteBPE, ids_col: str = "token_ids") -> DataFrame:
    """Decode token ids into a binary ``decoded`` column, which is null if any id is null or out of vocabulary.

    A complete text decodes to valid UTF-8, but a slice of its ids may begin or end inside a multi-byte character.
    """
    return docs.withColumn("decoded", map_slices(bpe.decode, "binary", col(ids_col)))


def round_trip(
    docs: DataFrame, bpe: ByteBPE, text_col: Column | str = "text"
) -> DataFrame:
    """Run ``encode`` and then ``decode`` in one Python worker to validate a vocabulary against a corpus."""

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = bpe.encode(texts)
        return to_struct_array(token_ids=ids, decoded=bpe.decode(ids))

    struct_col = map_slices(
        encode_and_decode,
        "token_ids array<int>, decoded binary",
        sanitize_text(text_col),
        max_items=SLICE_BYTES,
    )
    results = docs.withColumn("decoded", struct_col)
    return results.withColumns(
        {name: results["decoded"][name] for name in ("token_ids", "decoded")}
    )
