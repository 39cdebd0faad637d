"""Pack documents into training sequences using hierarchical best-fit bin packing.

Chunks are hash-partitioned into groups of bounded size, and each group is packed by best-fit
decreasing. Nearly full bins are final. The remaining bins become the items of the next round, which
merges several groups, and this repeats until one group is left. The rounds process only lengths,
not token data.
"""

from bisect import bisect_left, insort
from collections.abc import Sequence
from itertools import count, pairwise

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from larder.llm.arrays import to_binary_array, concat_ranges, run_starts
from larder.llm.corpus import select_document_texts
from larder.llm.tasks import Batches, Columns, map_batches, align_batches_to_groups
from larder.llm.tokenization import encode_texts, broadcast_vocabulary
from larder.storage.scratch import materialize

SEQUENCE_TOKENS = 2048

# A bin id bit-packs the round, the group and the bin's index within the group.
_ROUND_SHIFT, _GROUP_SHIFT = 56, 24


def _cut(
    batches: Batches, vocabulary: Broadcast, capacity: int, eos_token_id: int
) -> Columns:
    for doc_ids, token_ids, offsets in encode_texts(batches, vocabulary, eos_token_id):
        chunk_counts = -(-np.diff(offsets) // capacity)
        chunk_idx = concat_ranges(np.zeros_like(chunk_counts), chunk_counts)
        chunk_offsets = np.append(
            np.repeat(offsets[:-1], chunk_counts) + chunk_idx * capacity, len(token_ids)
        )
        yield {
            "doc_id": np.repeat(doc_ids, chunk_counts),
            "piece": chunk_idx,
            "start": chunk_idx * capacity,
            "length": np.diff(chunk_offsets),
            "token_ids": to_binary_array(token_ids, chunk_offsets),
        }


def tokenize_and_chunk(
    documents: DataFrame,
    tokenizer_file: str,
    capacity: int = SEQUENCE_TOKENS,
    eos_token_id: int = 0,
) -> DataFrame:
    """Tokenize each text, append ``eos_token_id``, and split into chunks of at most ``capacity``.

    Returns ``doc_id``, ``piece`` (zero-based chunk index), ``start``, ``length`` and ``token_ids``
    (32-bit little-endian). A null or empty text produces one chunk containing only the EOS token.
    Rows with a null ``doc_id`` are dropped, and the rest are deduplicated by ``doc_id``.
    """
    vocabulary = broadcast_vocabulary(documents.sparkSession, tokenizer_file)
    schema = "doc_id bigint, piece int, start bigint, length bigint, token_ids binary"
    return map_batches(
        select_document_texts(documents),
        _cut,
        schema,
        vocabulary,
        capacity,
        eos_token_id,
    )


def pack_best_fit(
    lengths: Sequence[int], capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Assign each item, in order, to the fullest bin it fits in. Return bin indices and offsets."""
    bins_by_free_space: list[tuple[int, int]] = []
    bins, offsets = [], []
    for length in lengths:
        pos = bisect_left(bins_by_free_space, (length, 0))
        free_space, bin_idx = (
            bins_by_free_space.pop(pos)
            if pos < len(bins_by_free_space)
            else (capacity, len(bins_by_free_space))
        )
        insort(bins_by_free_space, (free_space - length, bin_idx))
        bins.append(bin_idx)
        offsets.append(capacity - free_space)
    return np.array(bins), np.array(offsets)


def _pack_groups(
    batches: Batches, level: int, capacity: int, full: float, max_open_bins: int
) -> Columns:
    """Pack each group, leaving open the ``max_open_bins`` emptiest bins with load below ``full``."""
    for batch in align_batches_to_groups(batches, "group"):
        groups = batch["group"].to_numpy()
        for start, end in pairwise([*run_starts(groups), len(batch)]):
            items = batch[start:end]
            lengths = items["length"].to_numpy()
            bins, offsets = pack_best_fit(lengths.tolist(), capacity)
            loads = np.bincount(bins, lengths).astype(np.int64)
            is_open = loads < full
            is_open[np.argsort(loads, kind="stable")[max_open_bins:]] = False
            yield {
                **dict(zip(items.column_names, items.columns)),
                "bin": level << _ROUND_SHIFT | groups[start] << _GROUP_SHIFT | bins,
                "offset": offsets,
                "load": loads[bins],
                "open": is_open[bins],
            }


def _remap_merged_bins(placed: DataFrame, merged_bins: DataFrame) -> DataFrame:
    """Update the bin and offset of items whose bin was merged into another in a later round."""
    bin_mapping = merged_bins.selectExpr(
        "item AS bin", "bin AS outer_bin", "offset AS outer_offset"
    )
    return placed.join(bin_mapping, "bin", "left").selectExpr(
        "item",
        "coalesce(outer_bin, bin) AS bin",
        "offset + coalesce(outer_offset, 0) AS offset",
    )


def pack_chunks(
    chunks: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    fill_threshold: float = 0.99,
    group_items: int = 16_384,
    fan_in: int = 8,
) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset``, with no gaps between chunks.

    Chunks, such as those from ``tokenize_and_chunk``, must be unique by ``doc_id`` and ``piece``,
    which also break ties in ``length``. Other columns are preserved, except that any existing
    ``sequence_id`` and ``offset`` are replaced. Empty input returns no rows.

    Each task packs about ``group_items`` items at a time. Every round merges ``fan_in`` groups, each
    contributing at most ``group_items // fan_in`` bins, emptiest first. The other bins are final.
    """
    if not 2 <= fan_in <= group_items < 1 << (_GROUP_SHIFT - 1):
        raise ValueError("fan_in must be from 2 to group_items, and that below 2**23")
    chunks = materialize(chunks.drop("sequence_id", "offset"))
    num_chunks, max_length = chunks.selectExpr(
        "count(*)", "coalesce(max(length), 0)"
    ).first()
    if max_length > capacity:
        raise ValueError(
            f"a piece of {max_length} tokens doesn't fit a sequence of {capacity}"
        )
    num_groups = max(-(-num_chunks // group_items), 1)
    items = chunks.selectExpr(
        "struct(doc_id, piece) AS item",
        "bigint(length) AS length",
        f"pmod(xxhash64(doc_id, piece), {num_groups}) AS group",
    )
    rounds = []
    for level in count():
        sorted_items = items.repartition("group").sortWithinPartitions(
            "group", desc("length"), "item"
        )
        schema = f"{items.schema.toDDL()}, bin bigint, offset bigint, load bigint, open boolean"
        limits = (capacity, fill_threshold * capacity, group_items // fan_in)
        rounds.append(
            materialize(map_batches(sorted_items, _pack_groups, schema, level, *limits))
        )
        if num_groups == 1:
            break
        num_groups = -(-num_groups // fan_in)
        open_bins = rounds[-1].where("open AND offset = 0")
        items = open_bins.selectExpr(
            "bin AS item", "load AS length", f"group DIV {fan_in} AS group"
        )
    placements = rounds.pop()
    while rounds:
        placements = _remap_merged_bins(rounds.pop(), placements)
    sequence_assignments = placements.selectExpr(
        "item.*", "bin AS sequence_id", "offset"
    )
    return chunks.join(sequence_assignments, ["doc_id", "piece"])


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``token_ids``, ``doc_ids`` and chunk ``offsets``."""
    sorted_chunks = expr(
        "array_sort(collect_list(struct(offset, doc_id, token_ids))) AS pieces"
    )
    sequences = packed_chunks.groupBy("sequence_id").agg(sorted_chunks)
    return sequences.selectExpr(
        "sequence_id",
        "aggregate(pieces.token_ids, X'', (ids, more) -> concat(ids, more)) AS token_ids",
        "pieces.doc_id AS doc_ids",
        "pieces.offset AS offsets",
    )
