"""Near-duplicate detection with SimHash and an inverted index of fingerprint bytes.

Fingerprints that differ in at most ``d`` bits match in at least ``8 - d`` of their eight bytes. The
index maps each (position, byte) to a posting list of fingerprints. Scanning a fingerprint's posting
lists counts the bytes it shares with others. Pairs that meet the minimum become candidates and are
verified by Hamming distance.

Each posting list holds 1/256 of the corpus, so the index is sharded. A pair within the distance
matches in ``m`` of its first ``m + d`` bytes, and a fingerprint is routed to one shard for each
such combination of bytes. Each shard indexes the remaining positions, and oversized shards are
split on an additional byte.
"""

from collections.abc import Iterator
from itertools import batched, islice, pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from xxhash import xxh64_intdigest

from larder.functions.expressions import alias_expressions
from larder.llm.arrays import lengths_to_offsets, concat_ranges, run_ids, run_starts
from larder.llm.corpus import select_document_texts
from larder.llm.tasks import (
    Batches,
    Columns,
    split_batches_by_size,
    map_batches,
    align_batches_to_groups,
)
from larder.operators.components import connected_components
from larder.operators.joins import lookup, union_all
from larder.storage.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2

_SEED = 42
_BYTES = 8
_ROUTING_BYTES = 3
_SHINGLE_BATCH_SIZE = (1 << 16) - 1
_POSTING_BATCH_SIZE = 1 << 19


def compute_simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return a signed 64-bit SimHash: the bits set in over half of the text's shingle hashes."""
    words = text.lower().split()
    shifted = (
        islice(words, shift, None) for shift in range(min(shingle_words, len(words)))
    )
    hashes = map(xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(_SEED))
    bit_votes = np.zeros(64, np.int64)
    for hash_batch in batched(hashes, _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(np.array(hash_batch, "<u8").view(np.uint8)).reshape(-1, 64)
        bit_votes += 2 * bits.sum(axis=0, dtype=np.uint16).astype(np.int64) - len(
            hash_batch
        )
    return int(np.packbits(bit_votes > 0).view("<i8")[0])


def _fingerprint_texts(batches: Batches, shingle_words: int) -> Columns:
    for batch in split_batches_by_size(batches):
        texts = batch["text"].cast(pa.large_binary()).to_pylist()
        fingerprints = [compute_simhash(text, shingle_words) for text in texts]
        yield {"doc_id": batch["doc_id"], "fingerprint": fingerprints}


def _extend_routing_masks(
    entries: DataFrame, num_routed: int, max_distance: int
) -> DataFrame:
    """Extend a ``mask`` of ``num_routed`` bytes with each position where a pair may match next."""
    positions = (
        f"explode(sequence(position + 1, {num_routed + max_distance})) AS position"
    )
    return (
        entries.selectExpr("node", "fingerprint", "mask", positions)
        .selectExpr("* EXCEPT (mask)", "mask | shiftleft(255L, 8 * position) AS mask")
        .selectExpr("*", "fingerprint & mask AS shard")
    )


def _build_index_shards(
    nodes: DataFrame, max_distance: int, shard_size: int
) -> DataFrame:
    """Key fingerprints by ``mask`` and ``shard``, leaving at least ``d + 1`` bytes unmasked."""
    entries = nodes.selectExpr("node", "fingerprint", "0L AS mask", "-1 AS position")
    finalized = []
    for num_routed in range(_BYTES - max_distance - 1):
        if num_routed >= _ROUTING_BYTES:
            sizes = entries.groupBy("mask", "shard").count()
            oversized = materialize(sizes.where(f"count > {shard_size}").drop("count"))
            if oversized.isEmpty():
                break
            finalized.append(lookup(entries, oversized, ["mask", "shard"], "left_anti"))
            entries = lookup(entries, oversized, ["mask", "shard"], "left_semi")
        entries = _extend_routing_masks(entries, num_routed, max_distance)
    return union_all([*finalized, entries]).drop("position")


def _count_shared_bytes(
    batch: pa.RecordBatch,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield chunks of row pairs that share a posting list, with their counts of matching bytes."""
    masks = batch["mask"].to_numpy()
    fingerprints = batch["fingerprint"].to_numpy()
    shard_ids = run_ids(masks, batch["shard"].to_numpy())
    is_routing_byte = masks.view(np.uint8).reshape(-1, _BYTES) > 0
    rows, positions = np.nonzero(~is_routing_byte)
    values = fingerprints.view(np.uint8).reshape(-1, _BYTES)[rows, positions]
    posting_keys = (shard_ids[rows] * _BYTES + positions) * 256 + values
    order = np.argsort(posting_keys, kind="stable")
    postings, ranks = rows[order], np.argsort(order)
    num_following = (
        np.searchsorted(posting_keys[order], posting_keys, "right") - ranks - 1
    )
    row_starts = run_starts(rows)
    num_routed = is_routing_byte.sum(axis=1)
    splits = row_starts[
        run_starts(lengths_to_offsets(num_following)[row_starts] // _POSTING_BATCH_SIZE)
    ]
    for start, end in pairwise([*splits, len(rows)]):
        candidates = postings[
            concat_ranges(ranks[start:end] + 1, num_following[start:end])
        ]
        pairs = (
            np.repeat(rows[start:end], num_following[start:end]) * len(batch)
            + candidates
        )
        pairs, shared_bytes = np.unique(pairs, return_counts=True)
        left, right = np.divmod(pairs, len(batch))
        yield left, right, shared_bytes + num_routed[left]


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union each pair's sets in place, so every member points to the minimum of its set."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def _link_shards(batches: Batches, max_distance: int) -> Columns:
    """Verify candidate pairs within complete shards and yield the edges of a spanning forest."""
    for batch in align_batches_to_groups(batches, "mask", "shard"):
        fingerprints = batch["fingerprint"].to_numpy().view(np.uint64)
        nodes, node_indices = np.unique(batch["node"].to_numpy(), return_inverse=True)
        roots = np.arange(len(nodes))
        for left, right, shared_bytes in _count_shared_bytes(batch):
            is_candidate = shared_bytes >= _BYTES - max_distance
            left = left[is_candidate]
            right = right[is_candidate]
            is_match = (
                np.bitwise_count(fingerprints[left] ^ fingerprints[right])
                <= max_distance
            )
            _union_sets(
                roots, node_indices[left[is_match]], node_indices[right[is_match]]
            )
        is_non_root = nodes != nodes[roots]
        yield {"one": nodes[is_non_root], "other": nodes[roots][is_non_root]}


def find_connected_components(
    fingerprints: DataFrame, max_distance: int = MAX_DISTANCE, shard_size: int = 4096
) -> DataFrame:
    """Add ``component_id``, the smallest connected id, to each (``doc_id``, ``fingerprint``) row.

    Fingerprints are deduplicated before indexing, and shards larger than ``shard_size`` are split.
    """
    if not 0 <= max_distance < _BYTES - _ROUTING_BYTES:
        raise ValueError(
            f"max_distance must be from 0 to {_BYTES - _ROUTING_BYTES - 1}"
        )
    nodes = materialize(
        fingerprints.groupBy("fingerprint").agg(*alias_expressions(node="min(doc_id)"))
    )
    shards = _build_index_shards(nodes, max_distance, shard_size)
    ordered = shards.repartition("mask", "shard").sortWithinPartitions("shard", "mask")
    edges = map_batches(ordered, _link_shards, "one bigint, other bigint", max_distance)
    components = nodes.join(connected_components(edges, "one", "other"), "node", "left")
    component_ids = components.selectExpr(
        "fingerprint", "coalesce(component, node) AS component_id"
    )
    return lookup(fingerprints, component_ids, ["fingerprint"])


def find_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Transitively cluster documents whose fingerprints differ by at most ``max_distance`` bits.

    Returns ``doc_id``, ``fingerprint`` and ``component_id``, the cluster's smallest id. Empty input
    returns no rows. Shingles cover the full text, with only A-Z lower-cased. A text shorter than a
    shingle counts as one shingle, and a null text or one without words has the fingerprint 0. Rows
    with a null ``doc_id`` are dropped, and the rest are deduplicated by ``doc_id``.
    """
    schema = "doc_id bigint, fingerprint bigint"
    fingerprints = map_batches(
        select_document_texts(documents), _fingerprint_texts, schema, shingle_words
    )
    return find_connected_components(materialize(fingerprints), max_distance)
