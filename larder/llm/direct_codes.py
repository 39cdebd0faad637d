"""Directly addressable codes (Brisaboa, Ladra and Navarro, 2013).

Each value is split into chunks, lowest bits first. Level 0 holds the first chunk of every value,
level 1 the second chunk of those that have one, and so on. Each level has a continuation bitmap,
and the count of set bits before a value is its index in the next level. A rank directory gives that
count in constant time, which allows random access without decoding neighbouring values.

The encoding is an array of little-endian 64-bit words: the number of levels, each level's chunk
width and count, and then each level's chunks, bitmap and directory. The last level has only chunks.
"""

from dataclasses import dataclass

import numpy as np

from larder.llm.arrays import lengths_to_offsets

WORD = np.dtype("<u8")

# Bitmap words per rank block. The directory stores the count of set bits before each block.
_RANK_WORDS = 8
_BITS_PER_FLAG = 1 + 1 / _RANK_WORDS


def _count_words_needed(count: int, per_word: int) -> int:
    return -(-count // per_word)


def _shifts(width: int) -> np.ndarray:
    return np.arange(64 // width, dtype=WORD) * WORD.type(width)


def find_optimal_widths(values: np.ndarray) -> list[int]:
    """Find the chunk widths that minimise encoded size, by dynamic programming over bit positions."""
    num_bits = max(int(values.max(initial=0)).bit_length(), 1)
    best: dict[int, tuple[float, list[int]]] = {num_bits: (0.0, [])}
    for low in reversed(range(num_bits)):
        count = np.count_nonzero(values >= 1 << low) if low else len(values)
        candidates = []
        for high in range(low + 1, num_bits + 1):
            bits_per_value = 64 / (64 // (high - low)) + (
                _BITS_PER_FLAG if high < num_bits else 0
            )
            candidates.append(
                (count * bits_per_value + best[high][0], [high - low, *best[high][1]])
            )
        best[low] = min(candidates)
    return best[0][1]


def encode(values: np.ndarray) -> np.ndarray:
    """Encode unsigned 32-bit integers as directly addressable codes."""
    widths = find_optimal_widths(values)
    header, sections = [len(widths)], []
    for level, width in enumerate(widths, 1):
        header += [width, len(values)]
        shifts = _shifts(width)
        chunks = np.zeros(_count_words_needed(len(values), len(shifts)), WORD)
        for slot, shift in enumerate(shifts):
            low_bits = values[slot :: len(shifts)] & ((1 << width) - 1)
            chunks[: len(low_bits)] |= low_bits.astype(WORD) << shift
        sections.append(chunks)
        if level < len(widths):
            has_more = values >= 1 << width
            padded = np.pad(has_more, (0, -len(values) % (64 * _RANK_WORDS)))
            bitmap = np.packbits(padded, bitorder="little").view(WORD)
            popcounts = np.bitwise_count(bitmap).reshape(-1, _RANK_WORDS).sum(axis=1)
            sections += [bitmap, lengths_to_offsets(popcounts)[:-1].astype(WORD)]
            values = values[has_more] >> width
    return np.concatenate([np.array(header, WORD), *sections])


@dataclass(frozen=True)
class _Level:
    width: int
    count: int
    chunks: np.ndarray
    bitmap: np.ndarray
    directory: np.ndarray

    def chunks_at(self, indices: np.ndarray) -> np.ndarray:
        word, slot = np.divmod(indices, 64 // self.width)
        return (self.chunks[word] >> _shifts(self.width)[slot]) & (
            (1 << self.width) - 1
        )

    def all_chunks(self) -> np.ndarray:
        unpacked = (self.chunks[:, None] >> _shifts(self.width)).astype(np.uint32)
        return unpacked.ravel()[: self.count] & ((1 << self.width) - 1)

    def continues(self, indices: np.ndarray) -> np.ndarray:
        return (self.bitmap[indices // 64] >> (indices % 64).astype(WORD)) & 1 == 1

    def rank(self, indices: np.ndarray) -> np.ndarray:
        """Count the continuation bits set before each index."""
        block, bit_offset = np.divmod(indices, 64 * _RANK_WORDS)
        prefix_lengths = np.clip(
            bit_offset[:, None] - 64 * np.arange(_RANK_WORDS), 0, 64
        ).astype(WORD)
        prefix_bits = self.bitmap.reshape(-1, _RANK_WORDS)[block] << (
            64 - prefix_lengths
        )
        return (
            self.directory[block] + np.bitwise_count(prefix_bits).sum(axis=1)
        ).astype(np.int64)


class DirectCodes:
    """A random-access view of an encoded array, which may be a memory-mapped file."""

    def __init__(self, words: np.ndarray):
        num_levels = int(words[0])
        self._levels = []
        offset = 1 + 2 * num_levels
        for level, (width, count) in enumerate(
            words[1:offset].reshape(-1, 2).tolist(), 1
        ):
            num_blocks = (
                _count_words_needed(count, 64 * _RANK_WORDS)
                if level < num_levels
                else 0
            )
            sections = []
            for size in (
                _count_words_needed(count, 64 // width),
                num_blocks * _RANK_WORDS,
                num_blocks,
            ):
                sections.append(words[offset : offset + size])
                offset += size
            self._levels.append(_Level(width, count, *sections))

    def at(self, indices: np.ndarray) -> np.ndarray:
        """Decode the values at ``indices``, reading only a few words per level for each."""
        values = np.zeros(len(indices), WORD)
        pending, shift = np.arange(len(indices)), 0
        for level in self._levels:
            values[pending] |= level.chunks_at(indices) << shift
            if level is not self._levels[-1]:
                has_more = level.continues(indices)
                pending = pending[has_more]
                indices = level.rank(indices[has_more])
                shift += level.width
        return values.astype(np.uint32)

    def all(self) -> np.ndarray:
        """Decode all values, in order."""
        values = self._levels[-1].all_chunks()
        for level in reversed(self._levels[:-1]):
            flags = np.unpackbits(
                level.bitmap.view(np.uint8), count=level.count, bitorder="little"
            )
            values, high_bits = level.all_chunks(), values
            values[np.flatnonzero(flags)] |= high_bits << level.width
        return values
