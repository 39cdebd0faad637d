"""Joins that handle key skew and stay cheap when one side is an incremental batch."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr

from larder.functions.expressions import literal, alias_expressions
from larder.operators.parallelism import heap_bytes
from larder.storage.scratch import materialize_with_metrics

# Maximum keys per broadcast. A Bloom filter may hold this many per gigabyte of driver heap.
MAX_BROADCAST_KEYS = 4_000_000

# Bloom filter blocks per gigabyte of heap: under 10 MB, regardless of key count and key length.
_BLOCKS = 1 << 17

# Cap on the heap size used to scale broadcasts, because executors must hold them too.
_MAX_GIGABYTES = 8

# Memory cost of broadcasting a raw key, relative to a key in a Bloom filter.
_EXACT_KEY_COST = 32

_BLOOM_WORD_COLUMNS = ("_word0", "_word1", "_word2", "_word3")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def lookup(
    rows: DataFrame, parents: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join rows to parents that are unique by the join key ``on``. Null keys never match.

    Spark broadcasts ``parents`` if it is small. Otherwise, adaptive query execution splits a skewed
    key across several tasks, but only if the join reads both sides directly from a shuffle and
    the next step doesn't reuse its partitioning. A null-safe join condition ensures both, even
    next to an aggregation on the same key.
    """
    value_columns = [name for name in parents.columns if name not in on]
    lookup_df = parents.where(
        " AND ".join(f"{name} IS NOT NULL" for name in on)
    ).selectExpr(*(f"{name} AS _parent_{name}" for name in on), *value_columns)
    join_condition = expr(" AND ".join(f"{name} <=> _parent_{name}" for name in on))
    return rows.join(lookup_df, join_condition, how).drop(
        *(f"_parent_{name}" for name in on)
    )


def _get_heap_gigabytes(spark: SparkSession) -> int:
    return min(max(heap_bytes(spark) >> 30, 1), _MAX_GIGABYTES)


def _bloom_filter_exprs(
    spark: SparkSession, on: Sequence[str]
) -> tuple[str, dict[str, str]]:
    """Return SQL expressions for a key's block index and its bit mask in each word of the block."""
    key_hash = f"xxhash64({', '.join(on)})"
    bit_masks = {
        word: f"shiftleft(1L, int(shiftright({key_hash}, {32 + 6 * i}) & 63))"
        for i, word in enumerate(_BLOOM_WORD_COLUMNS)
    }
    return f"pmod({key_hash}, {_BLOCKS * _get_heap_gigabytes(spark)})", bit_masks


@dataclass(frozen=True)
class KeySketch:
    """A bounded-size Bloom filter that splits a DataFrame by key membership without a shuffle.

    The probed key columns must have the same types as those the filter was built from.

    Attributes:
        keys: A lower bound on the number of keys, 0 only if there are none.
        noted: The distinct non-null values of the additional columns collected during the build.
    """

    on: Sequence[str]
    blocks: DataFrame
    keys: int
    noted: Mapping[str, list]

    @classmethod
    def of(
        cls, rows: DataFrame, on: Sequence[str], collect_columns: Sequence[str] = ()
    ) -> "KeySketch":
        """Build the filter, collecting the low-cardinality ``collect_columns`` in the same pass."""
        block_expr, bit_masks = _bloom_filter_exprs(rows.sparkSession, on)
        hashed = rows.select(
            *alias_expressions(_block=block_expr, **bit_masks), *collect_columns
        )
        if collect_columns:
            grouped = hashed.groupingSets(
                [["_block"], list(collect_columns)], "_block", *collect_columns
            )
        else:
            grouped = hashed.groupBy("_block")
        materialized, metrics = materialize_with_metrics(
            grouped.agg(
                *alias_expressions(
                    **{word: f"bit_or({word})" for word in _BLOOM_WORD_COLUMNS}
                )
            ),
            _keys=f"sum(if(_block IS NULL, 0, bit_count({_BLOOM_WORD_COLUMNS[0]})))",
            **{name: f"collect_set({name})" for name in collect_columns},
        )
        blocks = materialized.where("_block IS NOT NULL").select(
            "_block", *_BLOOM_WORD_COLUMNS
        )
        return cls(
            on,
            blocks,
            metrics["_keys"] or 0,
            {name: metrics[name] for name in collect_columns},
        )

    def near(self, rows: DataFrame) -> DataFrame:
        """Return matching rows plus false positives, or all rows if the filter is over capacity."""
        return self._probe(rows, hits=True)

    def apart(self, rows: DataFrame) -> DataFrame:
        """Return the exact complement of ``near``: rows whose key is definitely absent."""
        return self._probe(rows, hits=False)

    def _probe(self, rows: DataFrame, hits: bool) -> DataFrame:
        spark = self.blocks.sparkSession
        if not 0 < self.keys <= MAX_BROADCAST_KEYS * _get_heap_gigabytes(spark):
            return rows if hits == bool(self.keys) else rows.where("false")
        block_expr, bit_masks = _bloom_filter_exprs(spark, self.on)
        all_bits_set = " AND ".join(
            f"({word} & {mask}) <> 0" for word, mask in bit_masks.items()
        )
        might_contain = expr(f"{block_expr} = _block AND {all_bits_set}")
        return rows.join(
            broadcast(self.blocks), might_contain, "left_semi" if hits else "left_anti"
        )


def key_filter(
    keys_df: DataFrame, on: Sequence[str], partition_by: Sequence[str] = ()
) -> Callable[[DataFrame], DataFrame]:
    """Build a shuffle-free prefilter that keeps at least the rows matching ``keys_df`` in ``on``.

    It prunes to the partitions present in ``keys_df``. If there are few enough keys, it also
    applies a Bloom filter; otherwise the downstream exact join does all the key filtering.
    """
    bloom_filter = KeySketch.of(keys_df, on, partition_by)

    def apply_filter(rows: DataFrame) -> DataFrame:
        for name in partition_by:
            values = sorted(map(literal, bloom_filter.noted[name]))
            rows = rows.where(f"{name} IN ({', '.join(values)})" if values else "false")
        return bloom_filter.near(rows)

    return apply_filter


def sparse_join(
    rows: DataFrame,
    right_df: DataFrame,
    on: Sequence[str],
    max_right_rows: int,
    join_fn: Callable[[DataFrame, DataFrame], DataFrame],
) -> DataFrame:
    """Run a left or anti join in which few rows match, without shuffling the remaining rows.

    ``max_right_rows`` is an upper bound on the size of ``right_df``, measured in narrow rows. If
    that is too large to broadcast, a Bloom filter of its keys selects the rows for a shuffle join.
    """
    if max_right_rows * _EXACT_KEY_COST <= MAX_BROADCAST_KEYS * _get_heap_gigabytes(
        rows.sparkSession
    ):
        return join_fn(rows, broadcast(right_df))
    bloom_filter = KeySketch.of(right_df, on)
    return union_all(
        [join_fn(bloom_filter.near(rows), right_df), bloom_filter.apart(rows)]
    )


def exclude_ids(
    rows: DataFrame, unwanted: DataFrame, column: str, max_id_count: int | None = None
) -> DataFrame:
    """Anti join ``rows`` against ``unwanted`` on an integer id ``column``.

    There are usually few enough ids to broadcast, which avoids shuffling ``rows``. They are
    counted unless the caller provides an upper bound in ``max_id_count``.
    """
    ids = unwanted.select(column)
    if (ids.count() if max_id_count is None else max_id_count) <= MAX_BROADCAST_KEYS:
        return rows.join(broadcast(ids), column, "left_anti")
    return lookup(rows, ids.distinct(), [column], "left_anti")
