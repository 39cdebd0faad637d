"""Exact substring deduplication using seed-and-extend matching.

1. Winnowing (Schleimer, Wilkerson and Aiken, 2003) selects an anchor for each window of
   ``min_words`` words: its n-gram with the minimum hash. Identical windows have the same anchor at
   the same offset, and adjacent windows usually share an anchor.
2. Anchors that occur more than once are seeds. Their occurrences are grouped, each with its
   surrounding words, and extended word by word to the left and right. All occurrences of a seed are
   extended together and split into equivalence classes where their words differ, so pairs are never
   enumerated.
3. A match with an earlier occurrence counts once it is ``min_words`` long. In each document the
   matches are merged into maximal repeated spans, which are removed.

Hashes only generate candidates; matches are verified against the actual words.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from larder.functions.expressions import alias_expressions
from larder.llm import arrays
from larder.llm.arrays import RangeHashes, Words
from larder.llm.corpus import select_document_texts
from larder.llm.tasks import (
    Batches,
    Columns,
    split_batches_by_size,
    map_batches,
    align_batches_to_groups,
)
from larder.operators.joins import lookup

MIN_WORDS = 20

# An anchor's windows are flagged in a bitmask that must fit in a positive 64-bit integer.
_MAX_EXTENSION_WORDS = 62
_POSITION_MASK = np.uint64(0xFFFFFFFF)

_OCCURRENCE_SCHEMA = "anchor bigint, part bigint, crowded boolean, doc_id bigint, first int, lead int, words binary"
_MATCH_SCHEMA = "doc_id bigint, first int, windows bigint, claim binary"
_RESULT_SCHEMA = (
    "doc_id bigint, n_words bigint, n_removed bigint, "
    "repeats array<struct<start: bigint, end: bigint>>, text string"
)


class _WindowConfig(NamedTuple):
    """Window and anchor lengths, in words."""

    window: int
    anchor: int

    @property
    def reach(self) -> int:
        return self.window - self.anchor


class _Anchors(NamedTuple):
    """Anchor hashes and word positions, with the first window and window count of each anchor."""

    hashes: np.ndarray
    places: np.ndarray
    firsts: np.ndarray
    counts: np.ndarray


def _winnow(words: Words, config: _WindowConfig) -> _Anchors:
    word_hashes = RangeHashes(words.data).between(words.starts, words.ends)
    positions = np.arange(len(word_hashes) - config.anchor + 1)
    ngram_hashes = RangeHashes(word_hashes).between(
        positions, positions + config.anchor
    )
    minima = (ngram_hashes & ~_POSITION_MASK) | positions.astype(np.uint64)
    covered = 1
    while covered <= config.reach:
        step = min(covered, config.reach + 1 - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    windows_per_text = np.maximum(np.diff(words.firsts) - config.window + 1, 0)
    windows = arrays.concat_ranges(words.firsts[:-1], windows_per_text)
    selected = (minima[windows] & _POSITION_MASK).astype(np.int64)
    runs = arrays.run_starts(selected)
    counts = np.diff(runs, append=len(selected))
    return _Anchors(
        ngram_hashes[selected[runs]].view(np.int64),
        selected[runs],
        windows[runs],
        counts,
    )


def _list_anchors(batches: Batches, config: _WindowConfig) -> Columns:
    for batch in split_batches_by_size(batches):
        words = Words.of(batch["text"])
        anchors = _winnow(words, config)
        doc_ids = batch["doc_id"].take(words.text_of(anchors.places))
        yield {"anchor": anchors.hashes, "doc_id": doc_ids}


def _list_occurrences(batches: Batches, config: _WindowConfig) -> Columns:
    """Yield each seed occurrence with its windows' words, of which ``lead`` precede the seed."""
    for batch in split_batches_by_size(batches):
        words = Words.of(batch["text"])
        seeds = batch["seeds"].flatten()
        anchors = _winnow(words, config)
        seed_indices = pc.index_in(anchors.hashes, value_set=seeds.field("anchor"))
        is_seed = seed_indices.is_valid().to_numpy(zero_copy_only=False)
        hashes, positions, first_windows, counts = (
            column[is_seed] for column in anchors
        )
        num_buckets = seeds.field("parts").take(seed_indices.drop_null()).to_numpy()
        text_ids = words.text_of(first_windows)
        doc_ids = batch["doc_id"].to_numpy()[text_ids]
        starts = first_windows - words.firsts[text_ids]
        salts = arrays.mix_hash64(arrays.mix_hash64(doc_ids) + starts.astype(np.uint64))
        yield {
            "anchor": hashes,
            "part": salts.view(np.int64) % num_buckets,
            "crowded": num_buckets > 1,
            "doc_id": doc_ids,
            "first": starts,
            "lead": positions - first_windows,
            "words": words.passages(first_windows, counts + config.window - 1),
        }


def _iter_extension_matches(
    batch: pa.RecordBatch, words: Words, config: _WindowConfig
) -> Iterator[np.ndarray]:
    """For 0, 1, ... words left of the anchor, yield a mask of rows repeating an earlier window."""
    rows = np.arange(len(batch))
    lengths = np.diff(words.firsts)
    aligned = np.zeros((config.reach + config.window, len(batch)), np.int32)
    columns = arrays.concat_ranges(config.reach - batch["lead"].to_numpy(), lengths)
    aligned[columns, np.repeat(rows, lengths)] = words.ids() + 1

    def extend(classes: np.ndarray, next_words: np.ndarray) -> np.ndarray:
        return np.unique(classes << 32 | next_words, return_inverse=True)[1]

    group_ids = arrays.run_ids(batch["anchor"].to_numpy(), batch["part"].to_numpy())
    seed_classes = reduce(extend, aligned[config.reach : config.window], group_ids)
    left_classes = accumulate(
        aligned[: config.reach][::-1], extend, initial=seed_classes
    )
    right_classes = list(
        accumulate(aligned[config.window :], extend, initial=seed_classes)
    )
    for left, right in zip(left_classes, reversed(right_classes)):
        _, earliest, classes = np.unique(
            left << 32 | right, return_index=True, return_inverse=True
        )
        yield earliest[classes] < rows


def _extend_seeds(batches: Batches, config: _WindowConfig) -> Columns:
    """Flag the ``windows`` of each occurrence that also appear in an earlier occurrence.

    A skewed (``crowded``) seed is salted into buckets that are extended independently. All its
    windows are flagged, and the first copy of each window in a bucket also emits its words as a
    ``claim``: a candidate for the first occurrence in the whole corpus.
    """
    for batch in align_batches_to_groups(batches, "anchor", "part"):
        words = Words.of(batch["words"])
        doc_ids, starts, anchor_offsets = (
            batch[name].to_numpy() for name in ("doc_id", "first", "lead")
        )
        is_skewed = batch["crowded"].to_numpy(zero_copy_only=False)
        counts = np.diff(words.firsts) - config.window + 1
        flags = np.zeros(len(batch), np.int64)
        for words_before, matched in enumerate(
            _iter_extension_matches(batch, words, config)
        ):
            window = anchor_offsets.astype(np.int64) - words_before
            in_bounds = (window >= 0) & (window < counts)
            flagged = in_bounds & (matched | is_skewed)
            flags[flagged] |= 1 << window[flagged]
            if len(rows := np.flatnonzero(flagged & ~matched)):
                passages = words.passages(
                    words.firsts[rows] + window[rows], config.window
                )
                yield {
                    "doc_id": doc_ids[rows],
                    "first": starts[rows] + window[rows],
                    "windows": np.zeros_like(rows),
                    "claim": [b" ".join(passage.split()) for passage in passages],
                }
        rows = np.flatnonzero(flags)
        yield {
            "doc_id": doc_ids[rows],
            "first": starts[rows],
            "windows": flags[rows],
            "claim": pa.nulls(len(rows)),
        }


def _find_repeated_windows(
    words: Words, matches: pa.ListArray, config: _WindowConfig
) -> np.ndarray:
    """Return the starts of flagged windows, excluding those confirmed as first occurrences."""
    flattened = matches.flatten()
    starts = (
        words.firsts[matches.value_parent_indices()]
        + flattened.field("first").to_numpy()
    )
    flags = flattened.field("windows").to_numpy()
    is_repeated = np.zeros(len(words.starts), bool)
    for window in range(config.reach + 1):
        is_repeated[starts[(flags >> window) & 1 == 1] + window] = True
    is_repeated[starts[flags == 0]] = False
    return np.flatnonzero(is_repeated)


def _cut_repeats(batches: Batches, config: _WindowConfig) -> Columns:
    for batch in split_batches_by_size(batches):
        words = Words.of(batch["text"])
        windows = _find_repeated_windows(words, batch["matches"], config)
        text_ids = words.text_of(windows)
        is_boundary = np.ones(len(windows) + 1, bool)
        is_boundary[1:-1] = (np.diff(windows) > config.window) | (np.diff(text_ids) > 0)
        starts = windows[is_boundary[:-1]]
        ends = windows[is_boundary[1:]] + config.window
        text_ids = text_ids[is_boundary[:-1]]
        span_offsets = np.searchsorted(text_ids, np.arange(len(batch) + 1))
        spans = pa.StructArray.from_arrays(
            [starts - words.firsts[text_ids], ends - words.firsts[text_ids]],
            ["start", "end"],
        )
        byte_bounds = np.column_stack(
            [words.starts[starts], words.ends[ends - 1]]
        ).ravel()
        run_lengths = np.diff(byte_bounds, prepend=0, append=len(words.data))
        retained_bytes = words.data[
            np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
        ]
        offsets = (
            words.offsets - arrays.lengths_to_offsets(run_lengths[1::2])[span_offsets]
        )
        yield {
            "doc_id": batch["doc_id"],
            "n_words": np.diff(words.firsts),
            "n_removed": np.diff(
                arrays.lengths_to_offsets(ends - starts)[span_offsets]
            ),
            "repeats": pa.ListArray.from_arrays(span_offsets, spans),
            "text": arrays.to_binary_array(retained_bytes, offsets).view(
                pa.large_string()
            ),
        }


def _collect_seeds_by_document(
    texts: DataFrame, config: _WindowConfig, part_size: int
) -> DataFrame:
    anchors = map_batches(texts, _list_anchors, "anchor bigint, doc_id bigint", config)
    repeated_anchors = anchors.groupBy("anchor").count().where("count > 1")
    seeds = repeated_anchors.selectExpr("anchor", f"ceil(count / {part_size}) AS parts")
    occurrences = lookup(anchors, seeds, ["anchor"], "inner")
    return occurrences.groupBy("doc_id").agg(
        *alias_expressions(seeds="collect_set(struct(anchor, parts))")
    )


def _collect_matches_by_document(matches: DataFrame) -> DataFrame:
    """Collect all matches per document, keeping only the earliest row for each ``claim``.

    Partial aggregation reduces identical claims to one row per task.
    """
    match_key = alias_expressions(
        flagged="if(claim IS NULL, struct(doc_id, first, windows), NULL)"
    )
    earliest = alias_expressions(
        won="min(struct(doc_id, first, windows)) FILTER (WHERE claim IS NOT NULL)"
    )
    deduplicated = matches.groupBy("claim", *match_key).agg(*earliest)
    return (
        deduplicated.selectExpr("inline(array(coalesce(flagged, won)))")
        .groupBy("doc_id")
        .agg(*alias_expressions(matches="collect_list(struct(first, windows))"))
    )


def remove_repeats(
    documents: DataFrame,
    min_words: int = MIN_WORDS,
    anchor_words: int = 6,
    part_size: int = 1024,
) -> DataFrame:
    """Remove every passage of ``min_words`` or more words that also starts earlier in the corpus.

    Earlier means in a smaller ``doc_id``, or at a lower offset in the same text. Words are split on
    ASCII whitespace and compared exactly. For each document, returns ``n_words``, ``n_removed``,
    the maximal ``repeats`` as half-open word ranges, and the ``text`` without them, with its
    remaining whitespace preserved.

    Null texts are treated as empty, texts shorter than ``min_words`` are unchanged, and empty input
    returns no rows. Rows with a null ``doc_id`` are dropped, and the rest are deduplicated by
    ``doc_id``. The result doesn't depend on ``anchor_words`` or on ``part_size``, the target number
    of a seed's occurrences processed together in a task.
    """
    if min(min_words, anchor_words, part_size) < 1:
        raise ValueError("min_words, anchor_words and part_size must be positive")
    config = _WindowConfig(
        min_words, min(max(anchor_words, min_words - _MAX_EXTENSION_WORDS), min_words)
    )
    texts = select_document_texts(documents)
    # Both joins reuse this shuffle, so the text is only shuffled once.
    partitioned = texts.repartition("doc_id")
    with_seeds = partitioned.join(
        _collect_seeds_by_document(texts, config, part_size), "doc_id"
    )
    occurrences = (
        map_batches(with_seeds, _list_occurrences, _OCCURRENCE_SCHEMA, config)
        .repartition("anchor", "part")
        .sortWithinPartitions("anchor", "part", "doc_id", "first")
    )
    matches = _collect_matches_by_document(
        map_batches(occurrences, _extend_seeds, _MATCH_SCHEMA, config)
    )
    return map_batches(
        partitioned.join(matches, "doc_id", "left"),
        _cut_repeats,
        _RESULT_SCHEMA,
        config,
    )
