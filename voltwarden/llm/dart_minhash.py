"""Weighted shingle sets and their DartMinHash signatures (Christiani, 2020).

Each element's hash seeds a Poisson process of points ("darts") in the positive (weight, rank) quadrant. A dart hits a
set if it falls below that element's weight in the set. Each dart maps to one signature coordinate, which keeps its
lowest-rank hit. Two sets then match in a coordinate with probability equal to their weighted Jaccard similarity. A
signature of length k costs about k log k darts plus one hash per element, rather than k hashes per element.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from voltwarden.llm.batches import (
    sizes_to_offsets,
    segment_indices,
    positions_in_segments,
)
from voltwarden.llm.words import (
    GOLDEN_RATIO_64,
    Words,
    dense_codes,
    mix64,
    window_hashes,
)

# The Poisson(1) CDF, scaled to the 64-bit hash range.
POISSON_CDF_THRESHOLDS = np.cumsum(
    [2**64 / math.e / math.factorial(k) for k in range(14)]
).astype(np.uint64)

MATRIX_COLUMNS = 1024


@dataclass(frozen=True)
class WeightedSets:
    """Non-empty sets stored as flat arrays of hashed ``elements`` and positive ``weights``, with per-set ``sizes``."""

    elements: np.ndarray
    weights: np.ndarray
    sizes: np.ndarray

    def totals(self) -> np.ndarray:
        """Return the total weight of each set."""
        return np.bincount(segment_indices(self.sizes), self.weights, len(self.sizes))

    def only(self, mask: np.ndarray) -> WeightedSets:
        """Return the sets selected by the boolean ``mask``."""
        element_mask = np.repeat(mask, self.sizes)
        return WeightedSets(
            self.elements[element_mask], self.weights[element_mask], self.sizes[mask]
        )

    def tagged(self) -> np.ndarray:
        """Return the elements salted with their set index, so that equal elements differ across sets."""
        return (
            self.elements
            + segment_indices(self.sizes).astype(np.uint64) * GOLDEN_RATIO_64
        )


def build_weighted_shingles(texts: pa.Array, width: int) -> WeightedSets:
    """Build lowercase shingles of ``width`` words for each text. A shorter or empty text produces a single shingle.

    A shingle that occurs n times has weight 1 + ln n, so that a heavily repeated line does not dominate its text.
    Weights are rounded to multiples of 1/16, which keeps their sums exact.
    """
    words = Words.between_spaces(pc.utf8_lower(texts))
    pad_sizes = np.maximum(width - words.sizes, 0)
    hashes = np.insert(
        words.hashes(), np.repeat(sizes_to_offsets(words.sizes)[1:], pad_sizes), 0
    )
    lengths = words.sizes + pad_sizes
    counts = lengths - width + 1
    shingles = window_hashes(hashes, width)[
        np.repeat(sizes_to_offsets(lengths)[:-1], counts)
        + positions_in_segments(counts)
    ]

    codes = dense_codes(WeightedSets(shingles, np.ones(len(shingles)), counts).tagged())
    is_first = np.diff(np.maximum.accumulate(codes), prepend=-1) > 0
    weights = np.round(16 + 16 * np.log(np.bincount(codes))) / 16
    return WeightedSets(
        shingles[is_first],
        weights,
        np.bincount(segment_indices(counts)[is_first], minlength=len(counts)),
    )


def weighted_jaccard(left: WeightedSets, right: WeightedSets) -> np.ndarray:
    """Compute the exact weighted Jaccard similarity between corresponding sets in ``left`` and ``right``."""
    right_idx = (
        pc.index_in(left.tagged(), pa.array(right.tagged())).fill_null(-1).to_numpy()
    )
    min_weights = np.minimum(left.weights, np.append(right.weights, 0)[right_idx])
    intersection = WeightedSets(left.elements, min_weights, left.sizes).totals()
    return intersection / (left.totals() + right.totals() - intersection)


def weighted_jaccard_matrix(left: WeightedSets, right: WeightedSets) -> np.ndarray:
    """Compute the exact weighted Jaccard similarity of all left-right pairs of sets using matrix products.

    Each element's weight is split into layers at the distinct weights it has across all sets. The intersection of two
    sets is the total weight of the layers they have in common.
    """
    weights, weight_idx = np.unique(
        np.concatenate([left.weights, right.weights]), return_inverse=True
    )
    element_codes = dense_codes(np.concatenate([left.elements, right.elements]))
    layers, last_layer = np.unique(
        element_codes << 32 | weight_idx, return_inverse=True
    )
    first_layer = np.searchsorted(layers, element_codes << 32)
    cumulative_weights = weights[layers & 0xFFFFFFFF]
    layer_weights = np.diff(cumulative_weights, prepend=0)
    layer_weights[first_layer] = cumulative_weights[first_layer]

    entry = segment_indices(last_layer - first_layer + 1)
    layer = first_layer[entry] + positions_in_segments(last_layer - first_layer + 1)
    row = segment_indices(np.append(left.sizes, right.sizes))[entry]
    n_left = len(left.sizes)
    left_counts, right_counts = (
        np.bincount(layer[mask], minlength=len(layers))
        for mask in (row < n_left, row >= n_left)
    )
    intersection = np.zeros((n_left, len(right.sizes)))

    # A layer found in exactly one set on each side affects a single pair, so it needs no matrix column.
    is_single_pair = ((left_counts == 1) & (right_counts == 1))[layer]
    left_rows, right_rows = (
        row[is_single_pair][np.argsort(layer[is_single_pair], kind="stable")]
        .reshape(-1, 2)
        .T
    )
    np.add.at(
        intersection,
        (left_rows, right_rows - n_left),
        layer_weights[np.unique(layer[is_single_pair])],
    )
    multi_pair_layers = np.flatnonzero(left_counts * right_counts > 1)
    for columns in np.array_split(
        multi_pair_layers, len(multi_pair_layers) // MATRIX_COLUMNS + 1
    ):
        indicator = np.zeros((n_left + len(right.sizes), len(columns)))
        in_chunk = np.isin(layer, columns)
        indicator[row[in_chunk], np.searchsorted(columns, layer[in_chunk])] = 1
        intersection += (indicator[:n_left] * layer_weights[columns]) @ indicator[
            n_left:
        ].T
    return intersection / (left.totals()[:, None] + right.totals() - intersection)


def compute_signatures(sets: WeightedSets, length: int) -> np.ndarray:
    """Return a signature of ``length`` darts per set. Sets with empty coordinates retry with a higher rank limit."""
    expected_darts = length * (math.log(length) + 3)
    min_ranks = np.full(len(sets.sizes) * length, np.inf)
    signatures = np.zeros(len(min_ranks), np.uint64)
    while (is_incomplete := np.isinf(min_ranks).reshape(-1, length).any(axis=1)).any():
        pending_sets = sets.only(is_incomplete)
        set_idx, ranks, darts = _generate_darts(
            pending_sets, expected_darts / pending_sets.totals()
        )
        slots = np.flatnonzero(is_incomplete)[set_idx] * length + (
            (darts & 0xFFFFF) * length >> 20
        ).view(np.int64)
        np.minimum.at(min_ranks, slots, ranks)
        is_min_rank = ranks == min_ranks[slots]
        signatures[slots[is_min_rank]] = darts[is_min_rank]
        expected_darts *= 2
    return signatures.reshape(-1, length)


def _generate_darts(
    sets: WeightedSets, rank_limits: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the set index, rank and hash of every dart below its element's weight and its set's rank limit.

    Regions are unit squares with one dart each on average, which suits weights of about 1 or more.
    """
    set_idx = segment_indices(sets.sizes)
    column_counts = np.ceil(sets.weights).astype(np.int64)
    element_idx = segment_indices(column_counts)
    column = positions_in_segments(column_counts)
    row_counts = np.ceil(rank_limits).astype(np.int64)[set_idx[element_idx]]
    column_idx = segment_indices(row_counts)
    row = positions_in_segments(row_counts)
    region_hashes = mix64(
        mix64(sets.elements[element_idx] + column.view(np.uint64))[column_idx]
        + row.view(np.uint64)
    )

    dart_counts = np.searchsorted(POISSON_CDF_THRESHOLDS, region_hashes)
    region_idx = segment_indices(dart_counts)
    darts = mix64(
        region_hashes[region_idx] + positions_in_segments(dart_counts).view(np.uint64)
    )
    # Dart hash layout, most significant bits first: 32 for rank, 12 for weight, 20 for the signature coordinate.
    column_idx = column_idx[region_idx]
    ranks = row[region_idx] + (darts >> 32).view(np.int64) / 2**32
    dart_set_idx = set_idx[element_idx][column_idx]
    below_weight = (darts >> 20 & 0xFFF).view(np.int64) < (
        (sets.weights[element_idx] - column) * 2**12
    )[column_idx]
    is_hit = below_weight & (ranks < rank_limits[dart_set_idx])
    return dart_set_idx[is_hit], ranks[is_hit], darts[is_hit]


def compute_band_keys(signatures: np.ndarray, band_size: int) -> np.ndarray:
    """Hash every ``band_size`` coordinates to an LSH key. A dart has one coordinate, so bands never share a key."""
    return (
        window_hashes(signatures.ravel(), band_size)[::band_size]
        .view(np.int64)
        .reshape(len(signatures), -1)
    )
