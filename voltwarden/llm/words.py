"""Vectorised word splitting for batches of texts, and 64-bit hashing of words and shingles."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from voltwarden.llm.batches import (
    to_list_array,
    list_sizes,
    sizes_to_offsets,
    segment_indices,
    positions_in_segments,
    segment_sums,
)

NON_ALPHANUMERIC_PATTERN = r"[^\p{L}\p{M}\p{N}]+"

# The multipliers of the SplitMix64 generator, and its increment.
MIX_FIRST = np.uint64(0xBF58476D1CE4E5B9)
MIX_SECOND = np.uint64(0x94D049BB133111EB)
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words of a batch of texts: ``codes`` index ``vocabulary``; ``sizes`` counts words per text.

    Operations that depend only on the word itself run once per vocabulary entry, and results are looked up by code.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of_lists(cls, word_lists: pa.ListArray) -> Words:
        """Build from one list of strings per text, dropping empty strings."""
        strings = word_lists.flatten()
        is_non_empty = pc.greater(pc.binary_length(strings), 0)
        encoded = strings.filter(is_non_empty).dictionary_encode()
        sizes = segment_sums(
            is_non_empty.to_numpy(zero_copy_only=False), list_sizes(word_lists)
        )
        return cls(
            encoded.dictionary, encoded.indices.to_numpy().astype(np.int64), sizes
        )

    @classmethod
    def between_spaces(cls, texts: pa.Array) -> Words:
        """Split texts on ASCII whitespace (space and U+0009 to U+000D) without normalising."""
        return cls.of_lists(pc.ascii_split_whitespace(texts))

    @classmethod
    def normalised(cls, texts: pa.Array) -> Words:
        """Split texts into lowercase runs of letters, marks and digits."""
        raw_words = cls.between_spaces(texts)
        cleaned_vocab = pc.replace_substring_regex(
            pc.utf8_lower(raw_words.vocabulary), NON_ALPHANUMERIC_PATTERN, " "
        )
        parts = cls.between_spaces(cleaned_vocab)
        codes = (
            to_list_array(parts.codes, parts.sizes)
            .take(raw_words.codes)
            .flatten()
            .to_numpy()
        )
        return cls(
            parts.vocabulary,
            codes,
            segment_sums(parts.sizes[raw_words.codes], raw_words.sizes),
        )

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return segment_indices(self.sizes)

    def hashes(self) -> np.ndarray:
        """Return the hash of each word, stable across slices and processes."""
        return hash_strings(self.vocabulary)[self.codes]

    def distinct(self) -> Words:
        """Deduplicate the words within each text. Word order is not preserved."""
        pairs = np.sort(self.owners() << 32 | self.codes)
        pairs = pairs[np.diff(pairs, prepend=-1) != 0]
        return Words(
            self.vocabulary,
            pairs & 0xFFFFFFFF,
            np.bincount(pairs >> 32, minlength=len(self.sizes)),
        )

    def passages(self, width: int) -> tuple[Words, np.ndarray]:
        """Return sliding windows of ``width`` words with 50% overlap, and the number of these passages per text.

        A shorter text, even an empty one, is one passage. The last passage of a longer text is aligned to its end.
        """
        stride = max(width // 2, 1)
        last_starts = np.maximum(self.sizes - width, 0)
        counts = -(-last_starts // stride) + 1
        text_indices = segment_indices(counts)
        starts = sizes_to_offsets(self.sizes)[text_indices] + np.minimum(
            positions_in_segments(counts) * stride, last_starts[text_indices]
        )
        sizes = np.minimum(self.sizes, width)[text_indices]
        return (
            Words(
                self.vocabulary,
                self.codes[np.repeat(starts, sizes) + positions_in_segments(sizes)],
                sizes,
            ),
            counts,
        )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    encoded = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixer to uint64 values, so that similar inputs give unrelated outputs."""
    values = values + GOLDEN_RATIO_64
    values ^= values >> 30
    values *= MIX_FIRST
    values ^= values >> 27
    values *= MIX_SECOND
    values ^= values >> 31
    return values


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash the window of ``width`` values starting at each position. Windows that run past the end are zero-padded."""
    padded = np.concatenate([hashes, np.zeros(width - 1, np.uint64)])
    combined = hashes.copy()
    for offset in range(1, width):
        combined *= GOLDEN_RATIO_64
        combined += padded[offset : offset + len(hashes)]
    return mix64(combined)


def dense_codes(values: np.ndarray) -> np.ndarray:
    """Dictionary-encode values as consecutive integers from 0, in order of first appearance."""
    return pa.array(values).dictionary_encode().indices.to_numpy().astype(np.int64)


def find_sorted(sorted_keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in ``sorted_keys``, or ``len(sorted_keys)`` if it is not found."""
    indices = np.searchsorted(sorted_keys, values)
    return np.where(
        np.append(sorted_keys, sorted_keys.dtype.type(0))[indices] == values,
        indices,
        len(sorted_keys),
    )
