"""Tokenizers for the counting and packing operators. Each maps an array of texts to an array of token id lists."""

from __future__ import annotations

import json
import os
from itertools import count
from pathlib import Path
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tokenizers

from voltwarden.llm.batches import flatten_string_bytes, concat_lists, sizes_to_offsets
from voltwarden.llm.byte_bpe import MergeRankTable, merge_pieces
from voltwarden.llm.words import Words

# A task clears its cache of encoded words once the cache exceeds this size.
MAX_REMEMBERED_BYTES = 32 << 20

# Latin, Greek, Cyrillic, common punctuation, kana and Han: characters that are unchanged by normalisation, and whose
# character class and single-character lowercase mapping are the same in every version of Unicode.
PLAIN_WORD_PATTERN = (
    r"\A[\x{0}-\x{12F}\x{131}-\x{17F}Α-ΡΣ-ώЀ-џ‐-‧、-。ぁ-ゔァ-ヺ一-龥]+\z"
)

NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]


class Tokenizer(Protocol):
    """Batch tokenizer interface, implemented by ``ByteBPE`` and ``WordTokenizer``."""

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each non-null text as a list of 32-bit token ids."""


def get_vocabulary_path(name: str, directory: str | None = None) -> Path:
    """Return the path of a file in ``directory``, which defaults to the TOKENIZER_DIR environment variable."""
    return Path(directory or os.environ["TOKENIZER_DIR"]) / name


def _bytes_to_unicode() -> list[str]:
    """Return the byte-level BPE alphabet: visible bytes map to themselves, the rest to code points from U+0100."""
    extra_code_points = count(0x100)
    return [
        chr(
            byte if byte > 0x20 and chr(byte).isprintable() else next(extra_code_points)
        )
        for byte in range(256)
    ]


class WordTokenizer:
    """A ``tokenizers`` BPE that lowercases, drops whitespace and uses an end-of-word suffix. Adds no special tokens.

    A text's ids are the concatenation of its words' ids, so each task encodes a distinct word once and caches it. Words
    matching ``PLAIN_WORD_PATTERN`` take a vectorised path using the split pattern and merges from the tokenizer file.
    All other words fall back to the library, so the ids always match the library's output.
    """

    def __init__(self, path: str | Path):
        self.definition = Path(path).read_text(encoding="utf-8")
        config = json.loads(self.definition)
        model = config["model"]
        if (config["normalizer"] or {}).get(
            "normalizers"
        ) != NORMALIZERS or not model.get("end_of_word_suffix"):
            raise ValueError(
                f"{path} is not a lower-casing BPE that drops white space and marks word ends."
            )
        vocab = model["vocab"]
        split_pattern = config["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        merge_pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        merges = [
            (vocab[left], vocab[right], vocab[left + right])
            for left, right in merge_pairs
        ]
        if np.any(np.diff([merged_id for _, _, merged_id in merges]) <= 0):
            raise ValueError(f"The ids of {path} are not in the order of its merges.")

        self.pairs = MergeRankTable(merges)
        self.pattern = regex.compile(f"\n|{split_pattern}")
        self.inner_ids, self.final_ids = (
            np.array(
                [vocab[character + suffix] for character in _bytes_to_unicode()],
                np.int32,
            )
            for suffix in ("", model["end_of_word_suffix"])
        )
        self.added_tokens = [token["content"] for token in config["added_tokens"]]
        self.library = None
        self._forget()

    def _forget(self) -> None:
        self.known_words = pa.array([], pa.string())
        self.known_ids = pa.array([], pa.list_(pa.int32()))

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        is_plain = pc.match_substring_regex(words, PLAIN_WORD_PATTERN)
        for token in self.added_tokens:
            is_plain = pc.and_not(is_plain, pc.match_substring(words, token))
        parts = [
            self._ask_library(words.filter(pc.invert(is_plain))),
            self._merge(words.filter(is_plain)),
        ]
        return pa.concat_arrays(parts).take(pc.sort_indices(pc.sort_indices(is_plain)))

    def _merge(self, words: pa.Array) -> pa.ListArray:
        line_bytes, _ = flatten_string_bytes(
            pc.binary_join_element_wise(pc.utf8_lower(words), "\n", "")
        )
        pieces = pa.array(
            self.pattern.findall(line_bytes.tobytes().decode(), concurrent=False),
            pa.string(),
        )
        is_word_end = pc.equal(pieces, "\n")
        piece_bytes, sizes = flatten_string_bytes(pieces.filter(pc.invert(is_word_end)))
        tokens = self.inner_ids[piece_bytes]
        last_indices = sizes_to_offsets(sizes)[1:] - 1
        tokens[last_indices] = self.final_ids[piece_bytes[last_indices]]
        pieces_per_word = (
            np.diff(
                np.flatnonzero(is_word_end.to_numpy(zero_copy_only=False)), prepend=-1
            )
            - 1
        )
        return concat_lists(merge_pieces(tokens, sizes, self.pairs), pieces_per_word)

    def _ask_library(self, words: pa.Array) -> pa.ListArray:
        if len(words) and self.library is None:
            self.library = tokenizers.Tokenizer.from_str(self.definition)
            self.library.no_padding()
            self.library.no_truncation()
        ids = [
            self.library.encode(word, add_special_tokens=False).ids
            for word in words.to_pylist()
        ]
        return pa.array(ids, pa.list_(pa.int32()))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each non-null text as a list of token ids."""
        if self.known_words.nbytes + self.known_ids.nbytes > MAX_REMEMBERED_BYTES:
            self._forget()
        words = Words.between_spaces(texts.cast(pa.string()))
        # Look up cached words in the slice's vocabulary, rather than the reverse, to build the smaller hash table.
        codes = pc.index_in(self.known_words, words.vocabulary).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words.vocabulary), -1)
        cache_indices[codes[codes >= 0]] = np.flatnonzero(codes >= 0)

        new_words = words.vocabulary.filter(pa.array(cache_indices < 0))
        cache_indices[cache_indices < 0] = len(self.known_words) + np.arange(
            len(new_words)
        )
        self.known_words = pa.concat_arrays([self.known_words, new_words])
        self.known_ids = pa.concat_arrays(
            [self.known_ids, self._encode_words(new_words)]
        )
        return concat_lists(
            self.known_ids.take(cache_indices[words.codes]), words.sizes
        )
