"""Tokenization and feature extraction for the toxicity tagger."""

import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np

from larder.llm.arrays import RangeHashes, lengths_to_offsets, mix_hash64

# Features are hashes of the full token and of its prefixes and suffix of these lengths.
_PREFIX_LENGTHS = (4, 5, 6, 7)
_SUFFIX_LENGTH = 3

# All letters, digits and combining marks used in words are below this code point.
_LETTER_CODE_POINT_LIMIT = 0x33500


@cache
def _get_case_fold_table() -> np.ndarray:
    """Return a table mapping each code point to lower case, or to 0 if it is a token separator."""
    chars = map(chr, range(_LETTER_CODE_POINT_LIMIT + 1))
    folded = (
        ord(c.lower()[0]) if unicodedata.category(c)[0] in "LMN" else 0 for c in chars
    )
    return np.fromiter(folded, np.uint32)


@dataclass(frozen=True)
class Tokens:
    """The alphanumeric tokens of a batch of texts, flattened in text order.

    Attributes:
        texts: The index of the text that contains each token.
        starts: Each token's start offset in its text, in code points.
        ends: Each token's exclusive end offset.
        firsts: The offsets of the texts into the token arrays.
        features: Case-insensitive 64-bit hashes, one row per feature template.
    """

    texts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    firsts: np.ndarray
    features: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[str]) -> "Tokens":
        """Tokenize texts and compute their features. Texts must not be null."""
        code_points = np.frombuffer(" ".join(texts).encode("utf-32-le"), "<u4")
        folded = _get_case_fold_table().take(code_points, mode="clip")
        boundaries = np.flatnonzero(np.diff(folded > 0, prepend=False, append=False))
        starts = boundaries[::2].copy()
        ends = boundaries[1::2].copy()
        feature_spans = [
            (starts, ends),
            *(
                (starts, np.minimum(starts + length, ends))
                for length in _PREFIX_LENGTHS
            ),
            (np.maximum(starts, ends - _SUFFIX_LENGTH), ends),
        ]
        hashes = RangeHashes(folded)
        features = np.array([hashes.between(*span) for span in feature_spans])
        features ^= mix_hash64(np.arange(len(feature_spans)))[:, None]
        char_offsets = lengths_to_offsets(
            np.array([len(text) + 1 for text in texts], np.int64)
        )
        token_offsets = np.searchsorted(starts, char_offsets)
        text_ids = np.repeat(np.arange(len(texts)), np.diff(token_offsets))
        text_starts = char_offsets[text_ids]
        return cls(
            text_ids,
            starts - text_starts,
            ends - text_starts,
            token_offsets,
            features.view(np.int64),
        )

    @property
    def stems(self) -> np.ndarray:
        """The full-token and prefix features of each token."""
        return self.features[:-1]

    @property
    def roots(self) -> np.ndarray:
        """The shortest-prefix feature of each token."""
        return self.features[1]

    @property
    def follows(self) -> np.ndarray:
        """Whether each token has a preceding token in the same text."""
        return np.diff(self.texts, prepend=-1) == 0
