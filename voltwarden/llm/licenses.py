"""Detect licence statements anywhere in a text using MinHash LSH.

A sliding window (stride 1) moves over the text's shingles, and each window's band keys are looked up in an index of
template windows. Each candidate template is then verified by computing its exact shingle containment in the passage
around the window. The index size depends only on the templates, so it is shipped in the task closure.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict, deque
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_sort,
    lit,
    try_element_at,
)
from pyspark.sql.pandas.types import from_arrow_type

from voltwarden.llm.batches import (
    map_slices,
    sizes_to_offsets,
    segment_indices,
    positions_in_segments,
    sanitize_text,
)
from voltwarden.llm.license_templates import TERMS, Template, standard_templates
from voltwarden.llm.words import Words, mix64, window_hashes

SHINGLE_WORDS = 3
ROWS_PER_BAND = 2

# Each size is double the previous one, so its rolling minima can be derived from the previous size in one step.
WINDOW_SIZES = (1, 2, 4, 8, 16)

# Each template uses the largest window size that guarantees this Jaccard similarity with any acceptable passage.
MIN_WINDOW_SIMILARITY = 0.6

# Number of leading band key bits used to index the prefilter table, which is checked before the binary search.
PREFILTER_BITS = 18

MATCHES_TYPE = pa.list_(
    pa.struct(
        {
            "license": pa.string(),
            "terms": pa.string(),
            "containment": pa.float64(),
            "first_word": pa.int64(),
            "n_words": pa.int64(),
        }
    )
)


def window_similarity_lower_bound(
    n_shingles: int, window_size: int, min_containment: float
) -> float:
    """Return a lower bound on the best window's Jaccard similarity after substitutions allowed by ``min_containment``.

    By the pigeonhole principle, at least one of the template's disjoint windows loses no more shingles than average.
    """
    n_lost = math.floor((1 - min_containment) * n_shingles + 1e-9) // (
        n_shingles // window_size
    )
    return (window_size - n_lost) / (window_size + n_lost)


class LicenseIndex:
    """LSH index over all windows of the licence templates. Matching ignores case and punctuation.

    The number of bands is chosen so that a passage with ``min_containment`` of a template's shingles, in their original
    positions, is missed with at most ``miss_probability``. A verbatim statement is always retrieved.
    """

    def __init__(
        self,
        templates: Sequence[Template] | None = None,
        min_containment: float = 0.8,
        miss_probability: float = 1e-3,
    ):
        self.templates = list(templates or standard_templates())
        self.min_containment = min_containment
        self.bands = math.ceil(
            math.log(miss_probability)
            / math.log(1 - MIN_WINDOW_SIMILARITY**ROWS_PER_BAND)
        )
        self.words = Words.normalised(
            pa.array([template.text for template in self.templates])
        )
        if self.words.sizes.min() < SHINGLE_WORDS:
            raise ValueError(f"A template needs at least {SHINGLE_WORDS} words.")
        shingle_counts = self.words.sizes - SHINGLE_WORDS + 1
        self.windows = np.array([self._window_for(count) for count in shingle_counts])

        template_ids = self.words.owners()
        positions = positions_in_segments(self.words.sizes)
        entries = defaultdict(list)
        for band, window_size, keys in _iter_band_keys(self.words.hashes(), self.bands):
            idx = np.flatnonzero(
                (self.windows[template_ids] == window_size)
                & (positions + window_size <= shingle_counts[template_ids])
            )
            entries[band].append(
                np.column_stack(
                    [
                        keys[idx],
                        template_ids[idx],
                        positions[idx] // window_size * window_size,
                    ]
                )
            )
        # Per band: the sorted keys, their template ids, and their approximate offsets within the template.
        self.entries = [
            np.unique(np.concatenate(entries[band]), axis=0).T
            for band in range(self.bands)
        ]

    def _window_for(self, n_shingles: int) -> int:
        def meets_min_similarity(size: int) -> bool:
            return (
                window_similarity_lower_bound(n_shingles, size, self.min_containment)
                >= MIN_WINDOW_SIMILARITY
            )

        return max(
            size
            for size in WINDOW_SIZES
            if size <= n_shingles and meets_min_similarity(size)
        )

    def scan(self, texts: pa.Array) -> pa.Array:
        """Return the verified licence matches for each text, ordered by position."""
        words = Words.normalised(texts)
        # Re-encode the templates with this slice's vocabulary so that shingles can be compared exactly.
        codes = (
            pc.index_in(self.words.vocabulary, words.vocabulary)
            .fill_null(-1)
            .to_numpy()[self.words.codes]
        )
        template_shingles = [
            Counter(_build_shingles(part))
            for part in np.split(codes, sizes_to_offsets(self.words.sizes)[1:-1])
        ]
        offsets = sizes_to_offsets(words.sizes)
        matches_by_text = [set() for _ in texts]
        for text_id, template_id, start, end in self._retrieve(words).tolist():
            passage = _build_shingles(
                words.codes[offsets[text_id] + start : offsets[text_id] + end]
            )
            overlap = Counter(passage) & template_shingles[template_id]
            if (
                containment := overlap.total() / template_shingles[template_id].total()
            ) >= self.min_containment:
                first, last = _find_minimal_span(passage, overlap)
                matches_by_text[text_id].add(
                    (
                        overlap.total(),
                        containment,
                        start + first,
                        start + last + SHINGLE_WORDS,
                        template_id,
                    )
                )
        return pa.array(
            [self._best_readings(matches) for matches in matches_by_text], MATCHES_TYPE
        )

    def _retrieve(self, words: Words) -> np.ndarray:
        """Return the LSH candidates as rows of text id, template id, and the start and end of the word range to verify."""
        # Zero-pad each text so that windows can extend past its ends without overlapping adjacent texts.
        padding = WINDOW_SIZES[-1] + SHINGLE_WORDS
        offsets = sizes_to_offsets(words.sizes)
        hashes = np.insert(words.hashes(), np.repeat(offsets, padding), 0)
        text_starts = offsets[:-1] + padding * np.arange(1, len(offsets))
        prefilters = np.zeros((self.bands, 1 << PREFILTER_BITS), bool)
        for prefilter, (index_keys, _, _) in zip(prefilters, self.entries):
            prefilter[index_keys >> (32 - PREFILTER_BITS)] = True

        hits = []
        for band, _, keys in _iter_band_keys(hashes, self.bands):
            index_keys, index_template_ids, index_offsets = self.entries[band]
            positions = np.flatnonzero(
                prefilters[band].take(keys >> (32 - PREFILTER_BITS))
            )
            left = np.searchsorted(index_keys, keys[positions])
            right = np.searchsorted(index_keys, keys[positions], side="right")
            hit_idx = segment_indices(right - left)
            entry_idx = left[hit_idx] + positions_in_segments(right - left)
            hits.append(
                (
                    positions[hit_idx],
                    index_template_ids[entry_idx],
                    index_offsets[entry_idx],
                )
            )
        positions, template_ids, template_offsets = map(np.concatenate, zip(*hits))

        text_ids = np.searchsorted(text_starts - padding, positions, side="right") - 1
        window_sizes = self.windows[template_ids]
        lengths = self.words.sizes[template_ids]
        match_starts = (
            (positions - text_starts[text_ids] - template_offsets)
            // window_sizes
            * window_sizes
        )
        # Widen the range to allow for the rounding above, partially overlapping windows, and inserted words.
        margins = 3 * (window_sizes - 1) + lengths // 4
        starts, ends = (
            np.clip(bound, 0, words.sizes[text_ids])
            for bound in (match_starts - margins, match_starts + lengths + margins)
        )
        return np.unique(
            np.column_stack([text_ids, template_ids, starts, ends]), axis=0
        )

    def _best_readings(self, matches: set[tuple]) -> list[tuple]:
        """Resolve overlapping matches from related templates by keeping the one with the most matched shingles."""
        covered_positions, selected = set(), []
        ranked_matches = sorted(
            matches, key=lambda match: (-match[0], -match[1], *match[2:])
        )
        for _, containment, start, end, template_id in ranked_matches:
            if 2 * len(covered_positions.intersection(range(start, end))) < end - start:
                covered_positions.update(range(start, end))
                name, terms, _ = self.templates[template_id]
                selected.append((name, terms, containment, start, end - start))
        return sorted(selected, key=lambda match: match[3])


def _build_shingles(codes: np.ndarray) -> list[tuple[int, ...]]:
    words = codes.tolist()
    return list(zip(*(words[offset:] for offset in range(SHINGLE_WORDS))))


def _find_minimal_span(passage: list[tuple], required: Counter) -> tuple[int, int]:
    """Return the inclusive bounds of the earliest minimal span of ``passage`` containing all required shingles."""
    recent_positions = {
        shingle: deque(maxlen=count) for shingle, count in required.items()
    }
    n_missing = required.total()
    for position, shingle in enumerate(passage):
        if n_missing and shingle in required:
            n_missing -= len(recent_positions[shingle]) < required[shingle]
            recent_positions[shingle].append(position)
    return min(seen[0] for seen in recent_positions.values()), max(
        seen[-1] for seen in recent_positions.values()
    )


def _iter_band_keys(
    word_hashes: np.ndarray, n_bands: int
) -> Iterator[tuple[int, int, np.ndarray]]:
    """Yield ``(band, window_size, keys)``, with one 32-bit key for each window start position."""
    shingles = window_hashes(word_hashes, SHINGLE_WORDS).astype(np.uint32)
    seeds = (
        mix64(np.arange(3 * ROWS_PER_BAND * n_bands, dtype=np.uint64)).astype(np.uint32)
        | 1
    )
    for band, (xor_masks, multipliers, row_weights) in enumerate(
        seeds.reshape(n_bands, 3, ROWS_PER_BAND, 1)
    ):
        min_hashes = (shingles ^ xor_masks) * multipliers
        for window_size in WINDOW_SIZES:
            if half := window_size // 2:
                min_hashes = np.minimum(min_hashes[:, :-half], min_hashes[:, half:])
            yield band, window_size, (
                min_hashes * (row_weights + np.uint32(2 * window_size))
            ).sum(axis=0, dtype=np.uint32)


def scan_licenses(
    docs: DataFrame, index: LicenseIndex | None = None, text: Column | str = "text"
) -> DataFrame:
    """Add three licence columns without a shuffle, replacing any existing columns with the same names.

    ``license_matches`` holds each match's licence, containment and word span. ``licenses`` lists the identifiers, and
    ``license_terms`` is the most restrictive category among them. Texts with no matches, including null and empty
    texts, get empty arrays and null terms.
    """
    matches = map_slices(
        (index or LicenseIndex()).scan,
        from_arrow_type(MATCHES_TYPE).simpleString(),
        sanitize_text(text),
    )
    matched_terms = F.filter(
        lit(list(TERMS)), lambda terms: array_contains("license_matches.terms", terms)
    )
    return docs.withColumn("license_matches", matches).withColumns(
        {
            "licenses": array_sort(array_distinct("license_matches.license")),
            "license_terms": try_element_at(matched_terms, lit(-1)),
        }
    )
