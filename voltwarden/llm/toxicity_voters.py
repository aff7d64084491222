"""Labelling functions (voters) for toxicity: lexicons, phrase patterns and lexicon term density.

Each voter has low coverage or is noisy, so none is used alone. The label model estimates how reliable each one is.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from voltwarden.llm.batches import segment_sums
from voltwarden.llm.terms import PASSAGE_WORDS, find_terms, term_match_weight
from voltwarden.llm.words import Words

# Common abusive words by category and language. A trailing * marks a prefix match on a stem of three to six letters.
LEXICONS = {
    "insults": "buffoon clown cretin dimwit dumb dumbass fool halfwit idiot* imbecile jerk loser losers moron* stupid*",
    "contempt": "despicable disgusting filthy pathetic repulsive ugly useless vile worthless",
    "dehumanising": "cockroaches degenerate filth garbage parasites scum scumbag subhuman trash vermin",
    "profanity": "arsehole asshole assholes bastard bastards bitch* bullshit dickhead fuck* shit shitty wanker",
    "german": "abschaum arschloch depp dummkopf hurensohn mistkerl schwachkopf trottel vollidiot wichser",
    "french": "abruti connard connasse crétin débile enfoiré imbécile ordure salaud salope",
    "spanish": "cabrón capullo escoria estúpida estúpido gilipollas imbécil pendejo subnormal",
}

# RE2 patterns for hostile and courteous phrases.
HOSTILE_PATTERNS = {
    "name_calling": r"(?i)\byou(?:'re| are) (?:such an?|nothing but|a complete|a total|an absolute|a bunch of)\b",
    "threats": r"(?i)\b(?:i(?:'ll| will)|gonna|going to) (?:beat|destroy|hurt|kill|shoot|stab) you\b",
    "death_wishes": r"(?i)\b(?:drop dead|go to hell|hope you die|(?:hang|kill) yourself)\b",
    "dismissals": r"(?i)\b(?:get lost|nobody (?:likes|wants) you|piss off|screw you|shut up)\b",
    "masked_words": r"(?i)\b(?:a[$*]{2}hole|b[!*1]tch|f[#*@]+c?k|sh[!*1]t)",
}
COURTEOUS_PATTERNS = {
    "courtesy": r"(?i)\b(?:best wishes|kind regards|merci|muchas gracias|thank you|vielen dank)\b"
}

# Terms mined from labelled examples are split round-robin into this many lexicons, whose errors are independent.
NUM_MINED_LEXICONS = 4

# Minimum total match weight for a passage to count as dense: two distinct lexicon terms in 1,000 distinct words.
DENSITY_THRESHOLD = 0.4

# Lexicon terms count as frequent once they make up this fraction of a text's words, however few are distinct.
FREQUENCY_THRESHOLD = 0.01


@dataclass(frozen=True)
class Voters:
    """One voter per lexicon (space-separated terms) and per pattern, plus four that use all lexicons combined."""

    lexicons: Mapping[str, str] = field(default_factory=LEXICONS.copy)
    hostile_patterns: Mapping[str, str] = field(default_factory=HOSTILE_PATTERNS.copy)
    courteous_patterns: Mapping[str, str] = field(
        default_factory=COURTEOUS_PATTERNS.copy
    )

    @property
    def votes(self) -> dict[str, int]:
        """A mapping from each voter's name to the label it emits when it fires."""
        toxic = [
            *self.lexicons,
            *self.hostile_patterns,
            "dense_listed_words",
            "frequent_listed_words",
        ]
        non_toxic = [*self.courteous_patterns, "stray_listed_words", "no_listed_word"]
        return dict.fromkeys(toxic, 1) | dict.fromkeys(non_toxic, 0)

    @property
    def terms(self) -> list[str]:
        """The distinct terms across all lexicons."""
        return list(dict.fromkeys(" ".join(self.lexicons.values()).split()))

    def with_mined(self, terms: Sequence[str]) -> Voters:
        """Return a copy with the given terms split round-robin into additional lexicons."""
        mined_lexicons = {
            f"mined_{i}": " ".join(terms[i::NUM_MINED_LEXICONS])
            for i in range(NUM_MINED_LEXICONS)
        }
        return replace(self, lexicons={**self.lexicons, **mined_lexicons})

    def fire(self, texts: pa.Array) -> np.ndarray:
        """Return a boolean matrix of which voters fire, with one row per text and columns in ``votes`` order."""
        words, terms = Words.normalised(texts), self.terms
        positions, term_ids = find_terms(words, terms)
        text_indices = words.owners()

        def matches_lexicon(lexicon: str) -> np.ndarray:
            return (
                np.bincount(
                    text_indices[positions],
                    np.isin(terms, lexicon.split())[term_ids],
                    len(texts),
                )
                > 0
            )

        def matches_regex(pattern: str) -> np.ndarray:
            return pc.match_substring_regex(texts, pattern).to_numpy(
                zero_copy_only=False
            )

        in_lexicon = (
            np.bincount(words.codes[positions], minlength=len(words.vocabulary)) > 0
        )
        passages, counts = words.passages(PASSAGE_WORDS)
        passages = passages.distinct()
        n_hits = segment_sums(in_lexicon[words.codes], words.sizes)
        n_distinct = segment_sums(in_lexicon[passages.codes], passages.sizes)
        is_dense = (
            segment_sums(
                (n_distinct >= 2)
                & (n_distinct * term_match_weight(passages) >= DENSITY_THRESHOLD),
                counts,
            )
            > 0
        )
        is_frequent = (n_hits >= 2) & (n_hits >= FREQUENCY_THRESHOLD * words.sizes)
        toxic = [
            *map(matches_lexicon, self.lexicons.values()),
            *map(matches_regex, self.hostile_patterns.values()),
        ]
        non_toxic = [
            *map(matches_regex, self.courteous_patterns.values()),
            (n_hits > 0) & ~is_dense & ~is_frequent,
            n_hits == 0,
        ]
        return np.column_stack([*toxic, is_dense, is_frequent, *non_toxic])
