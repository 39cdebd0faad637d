"""Vectorised array utilities for processing a whole batch of texts within a task."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Odd multipliers with well-mixed bits: the golden ratio, and the first of SplitMix64's finaliser.
_HASH_BASE = 0x9E3779B97F4A7C15
_MIX_MULTIPLIER = 0xBF58476D1CE4E5B9


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows that are equal in all columns."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_start)


def run_ids(*columns: np.ndarray) -> np.ndarray:
    """Return, for each row, the index of its run of consecutive equal rows."""
    starts = run_starts(*columns)
    return np.repeat(np.arange(len(starts)), np.diff(starts, append=len(columns[0])))


def count_prior_occurrences(keys: np.ndarray) -> np.ndarray:
    """Count, for each element, the earlier occurrences of the same key."""
    order = np.argsort(keys, kind="stable")
    return np.argsort(order) - np.searchsorted(keys[order], keys)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def to_byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and the offsets of an array of non-null strings."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the slices of ``data`` between consecutive offsets."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Map integers to uniformly distributed 64-bit hashes."""
    values = values.astype(np.uint64, copy=False)
    values = (values ^ (values >> 31)) * np.uint64(_MIX_MULTIPLIER)
    return values ^ (values >> 29)


class RangeHashes:
    """Polynomial hashes of arbitrary ranges of an array, each computed in constant time."""

    def __init__(self, values: np.ndarray):
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(self._powers(_HASH_BASE, len(values)) * values, out=self._sums[1:])
        self._inverses = self._powers(pow(_HASH_BASE, -1, 1 << 64), len(values))

    @staticmethod
    def _powers(base: int, count: int) -> np.ndarray:
        return np.cumprod(np.broadcast_to(np.uint64(base), count))

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash non-empty ranges. Equal contents give equal hashes regardless of position."""
        return mix_hash64(
            (self._sums[ends] - self._sums[starts]) * self._inverses[starts]
        )


@dataclass(frozen=True)
class Words:
    """A batch of texts tokenised into words on ASCII whitespace.

    Attributes:
        data: The concatenated bytes of the texts.
        offsets: The offsets of the texts in ``data``.
        starts: The start offset of each word in ``data``.
        ends: The exclusive end offset of each word in ``data``.
        firsts: The index of each text's first word, followed by the total word count.
    """

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    firsts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split non-null texts into words."""
        data, offsets = to_byte_buffer(texts)
        in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~(in_word[1:] & in_word[:-1])
        is_boundary[offsets] = True
        starts = np.flatnonzero(in_word & is_boundary[:-1])
        ends = np.flatnonzero(in_word & is_boundary[1:]) + 1
        return cls(data, offsets, starts, ends, np.searchsorted(starts, offsets))

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each given word."""
        return np.searchsorted(self.firsts, word_indices, "right") - 1

    def ids(self) -> np.ndarray:
        """Dictionary-encode the words as zero-based IDs, one per distinct word."""
        boundaries = np.concatenate(
            [[0], np.column_stack([self.starts, self.ends]).ravel()]
        )
        words = to_binary_array(self.data, boundaries).take(
            np.arange(1, len(boundaries) - 1, 2)
        )
        return words.dictionary_encode().indices.to_numpy()

    def passages(
        self, start_indices: np.ndarray, lengths: np.ndarray | int
    ) -> list[bytes]:
        """Return the bytes of the spans of ``lengths`` words starting at the given word indices."""
        data = self.data.tobytes()
        bounds = zip(
            self.starts[start_indices].tolist(),
            self.ends[start_indices + lengths - 1].tolist(),
        )
        return [data[start:end] for start, end in bounds]
