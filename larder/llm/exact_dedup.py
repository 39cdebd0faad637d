"""Exact deduplication by block naming (Karp, Miller and Rosenberg, 1972).

Texts are split into fixed-size blocks, and a sort gives equal blocks the same integer ID (``name``).
The IDs of adjacent blocks are paired and the pairs assigned IDs in the same way, until one ID
represents a whole text. IDs come from comparing contents, so different texts can never collide.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, xxhash64

from larder.functions.expressions import alias_expressions
from larder.llm.corpus import select_document_texts
from larder.llm.tasks import Batches, Columns, map_batches
from larder.operators.joins import lookup, union_all
from larder.storage.scratch import materialize

BLOCK_BYTES = 2048

# An ID is the partition ID followed by this many bits of dense rank within the partition.
_RANK_BITS = 40
_POSITION_COLUMNS = ("doc_id", "place", "places")


def _rank_values(batches: Batches) -> Columns:
    """Assign IDs within a sorted partition, then emit boundary values that may span partitions."""
    last_id = TaskContext.get().partitionId() << _RANK_BITS
    last_value, first_bucket = None, None
    boundary_rows: list[tuple[int, int, bytes]] = []
    for batch in batches:
        values = batch["value"]
        buckets = batch["bucket"].to_numpy()
        differs = pc.not_equal(values[1:], values[:-1]).to_numpy(zero_copy_only=False)
        is_new = np.append(values[0].as_py() != last_value, differs)
        ids = last_id + np.cumsum(is_new)
        last_id, last_value = ids[-1], values[-1].as_py()
        first_bucket = buckets[0] if first_bucket is None else first_bucket
        boundary_buckets = (first_bucket, buckets[-1])
        boundary_rows = [row for row in boundary_rows if row[0] in boundary_buckets]
        for i in np.flatnonzero(is_new & np.isin(buckets, boundary_buckets)):
            boundary_rows.append((buckets[i], ids[i], values[i].as_py()))
        yield {
            **{key: batch[key] for key in _POSITION_COLUMNS},
            "name": ids,
            "edge": pa.nulls(len(batch)),
        }
    if boundary_rows:
        _, ids, values = zip(*boundary_rows)
        yield {
            **dict.fromkeys(_POSITION_COLUMNS, pa.nulls(len(boundary_rows))),
            "name": ids,
            "edge": values,
        }


def _assign_value_ids(values_df: DataFrame) -> DataFrame:
    """Replace each ``value`` with an ID in ``name``, one per distinct value.

    Rows are range partitioned by hash and then position, so a skewed value spans many partitions.
    The hash only co-locates values. Values at partition boundaries are compared across partitions,
    and their IDs are merged through a broadcast join of about two rows per partition.
    """
    sorted_df = (
        values_df.withColumn("bucket", _hash_bucket("value"))
        .repartitionByRange("bucket", "doc_id", "place")
        .sortWithinPartitions("bucket", "value")
    )
    schema = "doc_id bigint, place int, places int, name bigint, edge binary"
    ranked_df = materialize(map_batches(sorted_df, _rank_values, schema))
    canonical_ids_df = ranked_df.where("edge IS NOT NULL").selectExpr(
        "name", "min(name) OVER (PARTITION BY edge) AS first_name"
    )
    joined_df = ranked_df.where("doc_id IS NOT NULL").join(
        broadcast(canonical_ids_df), "name", "left"
    )
    return joined_df.selectExpr(
        *_POSITION_COLUMNS, "coalesce(first_name, name) AS name"
    )


def _hash_bucket(column: str) -> Column:
    return xxhash64(column)


def _blocks(texts_df: DataFrame, block_bytes: int) -> DataFrame:
    last_index = f"int(greatest(length(content) - 1, 0) DIV {block_bytes})"
    contents_df = texts_df.selectExpr("doc_id", "binary(text) AS content")
    return contents_df.selectExpr(
        "*", f"explode(sequence(0, {last_index})) AS place"
    ).selectExpr(
        "doc_id",
        "place",
        f"{last_index} + 1 AS places",
        f"substring(content, place * {block_bytes} + 1, {block_bytes}) AS value",
    )


def _pair_adjacent_ids(ids_df: DataFrame) -> DataFrame:
    """Concatenate each pair of adjacent IDs into one value. A trailing odd ID stays unpaired."""
    parent_position = alias_expressions(
        place="shiftright(place, 1)", places="shiftright(places + 1, 1)"
    )
    left, right = (
        f"max(name) FILTER (WHERE place % 2 = {parity})" for parity in (0, 1)
    )
    return ids_df.groupBy("doc_id", *parent_position).agg(
        *alias_expressions(value=f"binary(concat_ws(' ', {left}, {right}))")
    )


def assign_text_ids(
    documents_df: DataFrame, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Give each document a (``level``, ``name``) key that uniquely identifies its text in this call.

    The text is shuffled once. Later rounds shuffle only IDs, half as many each time.
    """
    if block_bytes < 1:
        raise ValueError("a block holds at least one byte")
    level_dfs = [
        _assign_value_ids(_blocks(select_document_texts(documents_df), block_bytes))
    ]
    max_blocks = level_dfs[0].selectExpr("coalesce(max(places), 1)").first()[0]
    for _ in range((max_blocks - 1).bit_length()):
        level_dfs.append(
            _assign_value_ids(_pair_adjacent_ids(level_dfs[-1].where("places > 1")))
        )
    text_id_dfs = (
        ids_df.where("places = 1").selectExpr("doc_id", f"{level} AS level", "name")
        for level, ids_df in enumerate(level_dfs)
    )
    return union_all(text_id_dfs)


def find_exact_duplicates(
    documents_df: DataFrame, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Group documents with identical text and mark the largest ``doc_id`` in each group as kept.

    Returns ``doc_id``, ``keep_id``, ``group_size`` and ``kept`` for every document, and no rows for
    empty input. Null and empty texts form one group, and texts of any length are compared in full.
    Rows with a null ``doc_id`` are dropped, and rows with the same ``doc_id`` are deduplicated.
    """
    text_ids_df = materialize(assign_text_ids(documents_df, block_bytes))
    groups_df = text_ids_df.groupBy("level", "name").agg(
        *alias_expressions(keep_id="max(doc_id)", group_size="count(*)")
    )
    return lookup(text_ids_df, groups_df, ["level", "name"]).selectExpr(
        "doc_id", "keep_id", "group_size", "doc_id = keep_id AS kept"
    )
