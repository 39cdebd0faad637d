"""Parallel computation of the batch ranges that size-limited loads need to process a backlog.

Each batch boundary depends on the previous one, because ties extend a batch. However, the only
state a range of the backlog needs from earlier rows is the row count of the open batch (``fill``).
Each block of positions therefore builds a transition table that maps every entry fill to an exit
fill and a number of completed batches. As in a parallel prefix scan, the tables are composed up a
tree, and the actual entry state is then propagated down to each block.
"""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from larder.functions.expressions import alias_expressions
from larder.operators.ordered import order_within_key, lag_value, running_sum
from larder.storage.scratch import materialize

_TRANSITION_SCHEMA = "leaves array<int>, closes array<bigint>"
_STATE_SCHEMA = "fill int, closed bigint"


def _build_schema(df: DataFrame, key: Sequence[str], extra_fields: str) -> str:
    types = dict(df.dtypes)
    return ", ".join([*(f"{name} {types[name]}" for name in key), extra_fields])


def _compute_block_transitions(
    blocks: DataFrame, key: Sequence[str], batch_size: int
) -> DataFrame:
    """Compute each block's exit fill and completed batch count for every possible entry fill."""

    def build_transition_table(group_key: tuple, block: pd.DataFrame) -> pd.DataFrame:
        end_offsets = np.sort(block["upto"].to_numpy())
        batch_starts = block["before"].min() - np.arange(batch_size)
        batch_counts = np.zeros(batch_size, dtype=np.int64)
        while (is_full := batch_starts + batch_size <= end_offsets[-1]).any():
            batch_starts[is_full] = end_offsets[
                np.searchsorted(end_offsets, batch_starts[is_full] + batch_size)
            ]
            batch_counts += is_full
        return pd.DataFrame(
            [
                (
                    *group_key,
                    (end_offsets[-1] - batch_starts).astype(np.int32),
                    batch_counts,
                )
            ]
        )

    grouped = blocks.select(*key, "block", "before", "upto").groupBy(*key, "block")
    return grouped.applyInPandas(
        build_transition_table,
        _build_schema(blocks, key, f"block bigint, {_TRANSITION_SCHEMA}"),
    )


def _compute_entry_states(
    transitions: DataFrame, key: Sequence[str], last_block: int, fan_in: int
) -> DataFrame:
    """Compute the fill and the number of completed batches at the start of each block."""

    def compose_transitions(group_key: tuple, children: pd.DataFrame) -> pd.DataFrame:
        fill = np.arange(len(children["leaves"].iloc[0]))
        batch_counts = 0
        for child in children.sort_values("block").itertuples():
            fill, batch_counts = child.leaves[fill], batch_counts + child.closes[fill]
        return pd.DataFrame([(*group_key, fill, batch_counts)])

    def propagate_states(group_key: tuple, children: pd.DataFrame) -> pd.DataFrame:
        fill = children["fill"].iloc[0]
        batch_count = children["closed"].iloc[0]
        states = []
        for child in children.sort_values("block").itertuples():
            states.append((*group_key[:-1], child.block, fill, batch_count))
            fill, batch_count = child.leaves[fill], batch_count + child.closes[fill]
        return pd.DataFrame(states)

    transitions = transitions.selectExpr("*", f"block div {fan_in} AS parent")
    if last_block < fan_in:
        with_state = transitions.selectExpr("*", "0 AS fill", "0L AS closed")
    else:
        transitions = materialize(transitions)
        parents = transitions.groupBy(*key, "parent").applyInPandas(
            compose_transitions,
            _build_schema(transitions, key, f"block bigint, {_TRANSITION_SCHEMA}"),
        )
        states = _compute_entry_states(parents, key, last_block // fan_in, fan_in)
        with_state = transitions.join(
            states.withColumnRenamed("block", "parent"), [*key, "parent"]
        )
    return with_state.groupBy(*key, "parent").applyInPandas(
        propagate_states,
        _build_schema(transitions, key, f"block bigint, {_STATE_SCHEMA}"),
    )


def compute_batch_ranges(
    counts: DataFrame,
    key: Sequence[str],
    batch_size: int,
    *,
    block_rows: int = 20_000,
    fan_in: int = 256,
) -> DataFrame:
    """Split each key's backlog into batches of ``batch_size`` rows, never splitting a position.

    ``counts`` has one row per key and ``position``, with its row count in ``rows``. Returns the
    key, a 1-based ``batch_number``, ``rows``, and the batch's position bounds: ``after``
    (exclusive, null for the first batch) and ``through`` (inclusive). No task holds more than
    ``block_rows`` positions or the transition tables of ``fan_in`` blocks.
    """

    def split_block(group_key: tuple, block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("upto", ignore_index=True)
        end_offsets = block["upto"].to_numpy()
        batch_start = block.at[0, "before"] - block.at[0, "fill"]
        first_idx = 0
        segments = []
        while first_idx < len(end_offsets):
            last_idx = min(
                np.searchsorted(end_offsets, batch_start + batch_size),
                len(end_offsets) - 1,
            )
            segments.append((first_idx, last_idx))
            batch_start = end_offsets[last_idx]
            first_idx = last_idx + 1
        first_rows, last_rows = (
            block.iloc[list(indices)].reset_index(drop=True)
            for indices in zip(*segments)
        )
        return first_rows[[*key, "after"]].assign(
            batch_number=block.at[0, "closed"] + 1 + np.arange(len(segments)),
            through=last_rows["position"],
            rows=last_rows["upto"] - first_rows["before"],
        )

    ordered = order_within_key(counts, key, ["position"])
    total_rows = ordered.rows.selectExpr("coalesce(sum(rows), 0)").first()[0]
    with_offsets = ordered.annotate(
        upto=running_sum("rows"), after=lag_value("position")
    ).rows
    blocks = with_offsets.selectExpr(
        "* EXCEPT (rows)",
        "upto - rows AS before",
        f"(upto - rows) div {block_rows} AS block",
    )
    if total_rows <= block_rows:
        with_state = blocks.selectExpr("*", "0 AS fill", "0L AS closed")
    else:
        blocks = materialize(blocks)
        states = _compute_entry_states(
            _compute_block_transitions(blocks, key, batch_size),
            key,
            total_rows // block_rows,
            fan_in,
        )
        with_state = blocks.join(materialize(states), [*key, "block"])
    position_type = dict(counts.dtypes)["position"]
    segment_fields = f"after {position_type}, batch_number bigint, through {position_type}, rows bigint"
    segments = with_state.groupBy(*key, "block").applyInPandas(
        split_block, _build_schema(counts, key, segment_fields)
    )
    return segments.groupBy(*key, "batch_number").agg(
        *alias_expressions(
            after="min_by(after, through)", through="max(through)", rows="sum(rows)"
        )
    )
