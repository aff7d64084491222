"""Pack tokenised documents into training sequences using first-fit decreasing bin packing.

Documents are split only when they exceed the sequence capacity. Pieces are hash-partitioned into groups that are packed
independently, so a task holds one group in memory regardless of corpus size. Token ids are stored as binary values of
little-endian uint32, the format that a training data loader memory-maps.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    bit_count,
    col,
    collect_list,
    concat,
    count,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    repeat,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from voltwarden.functions.columns import alias_columns
from voltwarden.llm.batches import (
    to_binary_array,
    to_list_array,
    to_struct_array,
    list_sizes,
    map_slices,
    sizes_to_offsets,
    positions_in_segments,
    sanitize_text,
)
from voltwarden.llm.tokenizing import Tokenizer
from voltwarden.operators.skew import skew_aware_join
from voltwarden.session import stash

LONGEST_FIRST = [
    ("length", "descending"),
    ("doc_id", "ascending"),
    ("start", "ascending"),
    ("_piece", "ascending"),
]


@dataclass(frozen=True)
class PackingSettings:
    """Packing options. ``end_id`` is appended to every document. Larger groups reduce padding but use more task memory."""

    end_id: int
    capacity: int = 4096
    pieces_per_group: int = 4096
    seed: int = 0


class BinTournament:
    """A tournament tree over bins, where each node stores the maximum remaining capacity in its subtree."""

    def __init__(self, n_bins: int, capacity: int):
        self.capacity = capacity
        self.first_leaf = 1 << max(n_bins - 1, 0).bit_length()
        self.room = [capacity] * (2 * self.first_leaf)

    def place(self, size: int) -> tuple[int, int]:
        """Place an item in the first bin that fits it, in O(log n) time, and return the bin index and offset."""
        remaining, node = self.room, 1
        if size > remaining[1]:
            raise ValueError(
                f"A piece of {size} tokens does not fit a sequence of {self.capacity}."
            )
        while node < self.first_leaf:
            node = 2 * node + (remaining[2 * node] < size)
        placement = node - self.first_leaf, self.capacity - remaining[node]
        remaining[node] -= size
        while node := node // 2:
            remaining[node] = max(remaining[2 * node], remaining[2 * node + 1])
        return placement


def first_fit(sizes: Sequence[int], capacity: int) -> np.ndarray:
    """Pack items first-fit in input order and return each item's bin index and offset."""
    bins = BinTournament(len(sizes), capacity)
    return np.array([bins.place(size) for size in sizes], np.int64).reshape(-1, 2)


def split_into_pieces(
    docs: DataFrame,
    tokenizer: Tokenizer,
    settings: PackingSettings,
    text: Column | str = "text",
) -> DataFrame:
    """Tokenise each row, append the end token, and split the result into full-length pieces and a remainder.

    Returns ``doc_id``, ``start``, ``length``, ``doc_tokens`` and ``ids`` per piece. A null or empty text produces only
    the end token. Rows with a duplicate or null ``doc_id`` are treated as ordinary documents.
    """

    def tokenize_and_split(texts: pa.Array) -> pa.Array:
        encoded = tokenizer.encode(texts)
        sizes = list_sizes(encoded)
        ids = np.insert(
            encoded.flatten().to_numpy().astype("<u4"),
            sizes_to_offsets(sizes)[1:],
            settings.end_id,
        )
        piece_counts = sizes // settings.capacity + 1
        starts = positions_in_segments(piece_counts) * settings.capacity
        doc_tokens = np.repeat(sizes + 1, piece_counts)
        lengths = np.minimum(doc_tokens - starts, settings.capacity)
        return to_list_array(
            to_struct_array(
                start=starts,
                length=lengths,
                doc_tokens=doc_tokens,
                ids=to_binary_array(ids, lengths),
            ),
            piece_counts,
        )

    pieces = map_slices(
        tokenize_and_split,
        "array<struct<start long, length long, doc_tokens long, ids binary>>",
        sanitize_text(text),
    )
    return docs.select("doc_id", pieces.alias("pieces")).select(
        "doc_id", inline("pieces")
    )


def pack_pieces(pieces: DataFrame, settings: PackingSettings) -> DataFrame:
    """Add each piece's ``sequence_id`` and ``offset``. Pieces are contiguous from offset 0; sequence ids may have gaps.

    Packing and tie-breaking use only ``doc_id``, ``start`` and ``length``; other columns pass through. If document ids
    are unique, the result is deterministic for the given rows and seed.
    """
    pieces = pieces.drop("sequence_id", "offset", "_piece")
    # Token ids have few long repeats, so compressing them requires a codec with entropy coding.
    staged = stash(
        pieces.withColumn("_piece", monotonically_increasing_id()), compression="zstd"
    )
    n_groups = max(1, math.ceil(staged.count() / settings.pieces_per_group))

    def pack_group(key: tuple, group: pa.Table) -> pa.Table:
        group = group.sort_by(LONGEST_FIRST)
        bins, offsets = first_fit(group["length"].to_pylist(), settings.capacity).T
        return pa.table(
            {
                "_piece": group["_piece"],
                "sequence_id": bins * n_groups + key[0].as_py(),
                "offset": offsets,
            }
        )

    # Join token ids back after packing, because round-tripping whole groups through Python can stall the socket.
    assigned = _assign_groups(
        staged.select("_piece", "doc_id", "start", "length"), n_groups, settings
    )
    placements = assigned.groupBy("_group").applyInArrow(
        pack_group, "_piece long, sequence_id long, offset long"
    )
    return staged.join(placements.hint("shuffle_hash"), "_piece").drop("_piece")


def _assign_groups(
    pieces: DataFrame, n_groups: int, settings: PackingSettings
) -> DataFrame:
    """Hash-partition pieces into groups. Groups skewed by duplicate ids are redistributed by row position."""

    def hash_to_group(*keys: Column | str) -> Column:
        return pmod(xxhash64(lit(settings.seed), *keys), lit(n_groups))

    assigned = pieces.withColumn("_group", hash_to_group("doc_id", "start"))
    skew_flags = assigned.groupBy("_group").agg(
        (count("*") > 2 * settings.pieces_per_group).alias("_crowded")
    )
    assigned = skew_aware_join(assigned, skew_flags.filter("_crowded"), ["_group"])
    group_id = when(
        col("_crowded"), hash_to_group(monotonically_increasing_id())
    ).otherwise(col("_group"))
    return assigned.withColumn("_group", group_id).drop("_crowded")


def pack(docs: DataFrame, tokenizer: Tokenizer, settings: PackingSettings) -> DataFrame:
    """Split and pack documents, returning each piece with its token ids and placement. Empty input returns no rows."""
    return pack_pieces(split_into_pieces(docs, tokenizer, settings), settings)


def assemble_sequences(
    packed_pieces: DataFrame, settings: PackingSettings, pad_id: int
) -> DataFrame:
    """Return one row per sequence with its ``ids``, unpadded ``n_tokens``, and ``pieces`` for attention masks.

    Sequences are padded to the capacity unless their length is a power of two, which already batches efficiently.
    """
    sorted_pieces = array_sort(
        collect_list(struct("offset", "doc_id", "start", "length", "ids"))
    )
    sequences = packed_pieces.groupBy("sequence_id").agg(
        *alias_columns(n_tokens=F.sum("length"), pieces=sorted_pieces)
    )
    pad_length = (
        when(bit_count("n_tokens") == 1, 0)
        .otherwise(settings.capacity - col("n_tokens"))
        .cast("int")
    )
    tokens = aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    padding = unhex(repeat(lit(pad_id.to_bytes(4, "little").hex()), pad_length))
    pieces = transform("pieces", lambda piece: piece.dropFields("ids"))
    return sequences.select(
        "sequence_id",
        "n_tokens",
        *alias_columns(ids=concat(tokens, padding), pieces=pieces),
    )
