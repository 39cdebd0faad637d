"""Weighted interleaving of sources using Pfair scheduling (Baruah et al., 1996), in Spark SQL.

For a source with share ``w``, block ``j`` (zero-based) is released at slot ``floor(j / w)`` and is
due before ``ceil((j + 1) / w)``. Each slot is assigned to the released block with the earliest
deadline, so after any number of slots every source is less than one block from its target share.

With integer weights the schedule is periodic, and the period is the sum of the weights. One period
is computed from the weights alone, and a document's slot is derived from its rank in its source.
"""

import json
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, from_json, inline, lit

from larder.llm import pfair
from larder.llm.corpus import deduplicate_by_key
from larder.operators.joins import union_all
from larder.operators.ordered import order_within_key, running_count
from larder.storage.scratch import materialize

# Key for the weight shared by all sources that have no explicit weight, including null sources.
DEFAULT_SOURCE = None

# The lane column is the scheduling key: one value per explicitly weighted source, plus a shared
# value for the rest. It is never null, and the shared value sorts last.
_SHARED_LANE = "'shared'"
_LANE = f"coalesce(concat('own ', source), {_SHARED_LANE})"


def _select_document_sources(documents: DataFrame) -> DataFrame:
    return deduplicate_by_key(
        documents.selectExpr("bigint(doc_id) AS doc_id", "string(source) AS source")
    )


def _build_weight_table(
    spark: SparkSession, weights: Mapping[str | None, int]
) -> DataFrame:
    if any(weight < 0 or weight % 1 for weight in weights.values()):
        raise ValueError("weights are whole numbers from 0")
    rows = [
        {"source": source, "weight": int(weight)} for source, weight in weights.items()
    ]
    weights_array = from_json(
        lit(json.dumps(rows)), "array<struct<source string, weight bigint>>"
    )
    return spark.range(0, 1, numPartitions=1).select(inline(weights_array))


def _compute_typical_size(source_sizes: DataFrame) -> float:
    """Return the greater of the document-weighted median source size and the mean source size.

    The median excludes the largest source, which could otherwise set its own downweighting threshold.
    """
    mean_size, max_size = source_sizes.selectExpr(
        "coalesce(avg(count), 1)", "coalesce(max(count), 0)"
    ).first()
    size_histogram = source_sizes.selectExpr("count AS size").groupBy("size").count()
    median_expr = f"percentile(size, 0.5, size * (count - int(size = {max_size})))"
    return max(mean_size, size_histogram.selectExpr(median_expr).first()[0] or 0)


def compute_tempered_weights(documents: DataFrame, exponent: float = 0.5) -> DataFrame:
    """Compute a ``weight`` per ``source`` that downweights large sources and never oversamples.

    A source ``k`` times the typical size is capped at ``k ** exponent`` times that size. Very small
    sources lower the typical size by their document count, not by how many of them there are. A
    weight is the number of documents a source should contribute, so it is at least 1 for every
    source, including null.
    """
    source_sizes = materialize(
        _select_document_sources(documents).groupBy("source").count()
    )
    typical_size = _compute_typical_size(source_sizes)
    weight_expr = f"least(count, ceil({typical_size}D * pow(count / {typical_size}D, {exponent}D)))"
    return source_sizes.selectExpr("source", f"{weight_expr} AS weight")


def _validate_weights(weights: DataFrame) -> DataFrame:
    weights = materialize(weights.selectExpr("string(source) AS source", "weight"))
    is_valid = expr(
        "every(coalesce(weight >= 0 AND weight % 1 = 0, false)) AND count(*) = 1 AS ok"
    )
    if not weights.groupBy("source").agg(is_valid).where("NOT ok").isEmpty():
        raise ValueError("weights are whole numbers from 0, one per source")
    return weights.selectExpr("source", f"{_LANE} AS lane", "bigint(weight) AS weight")


def _assign_slots(blocks: DataFrame, schedule: DataFrame, period: int) -> DataFrame:
    """Add a ``slot`` column to rows that have ``weight``, ``member`` and ``block`` columns."""
    return (
        blocks.selectExpr("*", "block % weight AS turn")
        .join(schedule, ["weight", "member", "turn"])
        .selectExpr("*", f"block DIV weight * {period} + first_slot AS slot")
    )


def interleave(
    documents: DataFrame,
    weights: DataFrame | Mapping[str | None, int],
    block_rows: int = 1,
    seed: int = 0,
) -> DataFrame:
    """Shuffle documents by ``seed`` and schedule them in single-source blocks of ``block_rows``.

    Returns ``doc_id``, ``source``, ``target_share``, ``block``, the block's ``release``,
    ``deadline`` and ``slot``, and ``selected``. The mix is the selected documents ordered by slot.
    It ends at the first slot whose source is exhausted, since the target shares can't be met after
    that. Unselected documents keep their later slots, or have a null slot if their source has no
    weight.

    ``weights`` is a mapping or a DataFrame of ``source`` and ``weight``. The cost grows with the sum
    of the weights. Deadline ties are broken by lower weight, then by source name.

    The text column is not read. A null source uses the ``DEFAULT_SOURCE`` weight, weights of sources
    with no documents are ignored, and empty input returns no rows. Rows with a null ``doc_id`` are
    dropped, and the rest are deduplicated by ``doc_id``.
    """
    if isinstance(weights, Mapping):
        weights = _build_weight_table(documents.sparkSession, weights)
    weights = _validate_weights(weights)
    document_lanes = (
        _select_document_sources(documents)
        .join(weights.drop("weight"), "source", "left")
        .selectExpr("doc_id", "source", f"coalesce(lane, {_SHARED_LANE}) AS lane")
    )
    lane_sizes = document_lanes.groupBy("lane").count()
    active_lanes = lane_sizes.join(weights.where("weight > 0").drop("source"), "lane")
    ranked_lanes = (
        order_within_key(active_lanes, ["weight"], ["lane"])
        .annotate(number=running_count())
        .rows
    )
    lanes = materialize(
        ranked_lanes.selectExpr(
            "lane",
            "weight",
            "number - 1 AS member",
            f"(count - 1) DIV {block_rows} + 1 AS blocks",
        )
    )
    period = lanes.selectExpr("coalesce(sum(weight), 1)").first()[0]
    schedule = materialize(pfair.schedule_period(lanes, period))
    first_missing_blocks = _assign_slots(
        lanes.withColumnRenamed("blocks", "block"), schedule, period
    )
    end_slot = first_missing_blocks.selectExpr("coalesce(min(slot), 0)").first()[0]

    shuffled_docs = document_lanes.join(lanes, "lane").selectExpr(
        "* EXCEPT (blocks)", f"xxhash64(doc_id, {seed}L) AS lot"
    )
    ranked_docs = (
        order_within_key(shuffled_docs, ["lane"], ["lot", "doc_id"])
        .annotate(number=running_count())
        .rows
    )
    blocks = ranked_docs.selectExpr("*", f"(number - 1) DIV {block_rows} AS block")
    scheduled_docs = _assign_slots(blocks, schedule, period).selectExpr(
        "doc_id",
        "source",
        f"weight / {period} AS target_share",
        "block",
        f"{pfair.release_slot('block', period)} AS release",
        f"{pfair.deadline_slot('block', period)} AS deadline",
        "slot",
        f"slot < {end_slot}L AS selected",
    )
    unweighted_docs = document_lanes.join(lanes, "lane", "left_anti")
    return union_all(
        [
            scheduled_docs,
            unweighted_docs.selectExpr("doc_id", "source", "false AS selected"),
        ]
    )
