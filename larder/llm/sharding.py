"""Consistent hashing with bounded loads (Mirrokni, Thorup and Zadimoghaddam, 2018), in Spark SQL.

Keys and the virtual nodes of each shard are hashed onto a ring. A key is assigned to the next node
clockwise whose shard is not full. Keys are assigned in ring order, so each node receives a
contiguous range of ranks. One balanced sort therefore ranks the keys, the ring traversal needs only
the count of keys before each node, and a broadcast join with the ranges assigns keys to shards.
"""

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from larder.llm.corpus import deduplicate_by_key
from larder.operators.joins import union_all
from larder.operators.ordered import order_within_key, running_sum
from larder.storage.scratch import materialize

# The traversal runs in a single task and its ranges are broadcast, so the ring size is limited.
MAX_NODES = 1 << 18

_RING_ORDER = "ORDER BY lap, position, shard"
_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


def _compute_shard_cutoffs(
    node_visits: DataFrame, num_shards: int, capacity: str
) -> DataFrame:
    """Traverse the ring to find each shard's ``reach``, the exclusive upper bound of its ranks."""
    accepted = "least(walk.room[stop.shard], stop.arrived - walk.placed)"
    traversal_expr = f"""aggregate(
        array_sort(collect_list(struct(lap, position, shard, arrived))),
        named_struct(
            'placed', 0L,
            'room', transform(sequence(0, {num_shards - 1}), shard -> bigint({capacity})),
            'reach', array_repeat(0L, {num_shards})),
        (walk, stop) -> if({accepted} = 0, walk, named_struct(
            'placed', walk.placed + {accepted},
            'room', transform(walk.room, (room, i) -> if(i = stop.shard, room - {accepted}, room)),
            'reach', transform(
                walk.reach, (reach, i) -> if(i = stop.shard, walk.placed + {accepted}, reach)))),
        walk -> walk.reach)"""
    cutoffs = node_visits.selectExpr(f"{traversal_expr} AS reaches")
    return cutoffs.selectExpr("posexplode(reaches) AS (shard, reach)")


def _compute_node_ranges(
    nodes: DataFrame, num_keys: int, num_shards: int, capacity: str
) -> DataFrame:
    """Return the rank ranges ``[low, high)`` assigned to the nodes, each with its ``first_slot``.

    A second pass assigns the keys that wrap around the end of the ring.
    """
    passes = nodes.selectExpr("*", "explode(array(0, 1)) AS lap")
    node_visits = passes.selectExpr(
        "* EXCEPT (arrived)", f"if(lap = 0, arrived, {num_keys}L) AS arrived"
    )
    upper_bound = f"max(least(arrived, reach)) OVER ({_RING_ORDER})"
    slot_offset = f"sum(high - low) OVER (PARTITION BY shard {_RING_ORDER} {_PRECEDING_ROWS_FRAME})"
    return (
        node_visits.join(
            broadcast(_compute_shard_cutoffs(node_visits, num_shards, capacity)),
            "shard",
        )
        .selectExpr("*", f"{upper_bound} AS high")
        .selectExpr("*", f"lag(high, 1, 0L) OVER ({_RING_ORDER}) AS low")
        .where("low < high")
        .selectExpr(
            "shard", "low", "high", f"coalesce({slot_offset}, 0L) AS first_slot"
        )
    )


def assign_shards(
    documents: DataFrame,
    num_shards: int,
    key: str = "doc_id",
    slack: float = 0.0,
    virtual_nodes: int = 256,
) -> DataFrame:
    """Assign each document a ``shard`` and a consecutive ``slot`` within it, both zero-based.

    No shard exceeds ``1 + slack`` times the mean count, rounded up. Without slack, counts differ by
    at most one; more slack moves fewer documents when shards or documents are added.

    ``key`` is the SQL expression to hash, and null is treated like any other key. Documents with
    equal keys, however many, are placed contiguously in ``doc_id`` order and split across shards
    only when a shard is full. Empty input returns no rows. Rows with a null ``doc_id`` are dropped,
    and the rest are deduplicated by ``doc_id``.
    """
    if (
        min(num_shards, virtual_nodes) < 1
        or num_shards * virtual_nodes > MAX_NODES
        or slack < 0
    ):
        raise ValueError(
            f"a ring has from 1 to {MAX_NODES} nodes, and slack isn't negative"
        )
    hashed = documents.selectExpr(
        "bigint(doc_id) AS doc_id", f"xxhash64({key}) AS position"
    )
    keys = deduplicate_by_key(materialize(hashed))
    num_keys = keys.count()
    shard = f"int(id DIV {virtual_nodes})"
    replica = f"id % {virtual_nodes}"
    nodes = documents.sparkSession.range(
        0, num_shards * virtual_nodes, numPartitions=1
    ).selectExpr(
        f"{shard} AS shard", f"xxhash64('node', {shard}, {replica}) AS position"
    )
    ring = order_within_key(
        union_all([keys, nodes]), [], ["position", "shard", "doc_id"]
    )
    ranked = materialize(
        ring.annotate(arrived=running_sum("bigint(shard IS NULL)")).rows
    )

    balanced_capacity = (
        f"{num_keys // num_shards}L + int(shard < {num_keys % num_shards})"
    )
    capacity = (
        f"{ceil((1 + slack) * num_keys / num_shards)}L" if slack else balanced_capacity
    )
    ranges = _compute_node_ranges(
        ranked.where("shard IS NOT NULL"), num_keys, num_shards, capacity
    )
    bin_size = num_keys // (num_shards * virtual_nodes) + 1
    bins_expr = (
        f"explode(sequence(low DIV {bin_size}, (high - 1) DIV {bin_size})) AS stretch"
    )
    return (
        ranked.where("shard IS NULL")
        .selectExpr(
            "doc_id", "arrived - 1 AS rank", f"(arrived - 1) DIV {bin_size} AS stretch"
        )
        .join(broadcast(ranges.selectExpr("*", bins_expr)), "stretch")
        .where("rank >= low AND rank < high")
        .selectExpr("doc_id", "shard", "first_slot + rank - low AS slot")
    )
