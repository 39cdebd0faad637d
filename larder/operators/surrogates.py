"""Surrogate id assignment for new rows, without a single-partition global sort.

Every strategy is deterministic given the rows' contents, so a retried task assigns the same ids.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from larder.operators.ordered import order_within_key, running_count
from larder.operators.parallelism import get_shuffle_partitions

_BUCKETS_PER_PARTITION = 8

# A bucket holding a single group produces one file; too few such buckets would leave cores idle.
ROWS_PER_LANE = 250_000
_MIN_FULL_BUCKETS = 8


def _assign_interleaved_ids(
    rows: DataFrame,
    key: Sequence[str],
    last_id: int,
    bucket_expr: str,
    num_buckets: int,
) -> DataFrame:
    row_index = f"row_number() OVER (PARTITION BY _lane ORDER BY id NULLS FIRST, {', '.join(key)}) - 1L"
    return rows.selectExpr("*", f"{bucket_expr} AS _lane").selectExpr(
        f"coalesce(id, {last_id + 1}L + ({row_index}) * {num_buckets} + _lane) AS id",
        "* EXCEPT (id, _lane)",
    )


def assign_surrogate_ids(
    rows: DataFrame, key: Sequence[str], last_id: int
) -> DataFrame:
    """Assign a unique id above ``last_id`` to each row with a null ``id``, in a single shuffle.

    Keys are hashed into buckets with interleaved ids, which leaves a few gaps near the highest ids.
    """
    num_buckets = _BUCKETS_PER_PARTITION * get_shuffle_partitions(rows.sparkSession)
    return _assign_interleaved_ids(
        rows,
        key,
        last_id,
        f"pmod(xxhash64({', '.join(key)}), {num_buckets})",
        num_buckets,
    )


def can_fill_buckets(count: int) -> bool:
    """Return whether ``count`` rows are enough for ``assign_surrogate_ids_by_group``."""
    return count >= _MIN_FULL_BUCKETS * ROWS_PER_LANE


def assign_surrogate_ids_by_group(
    rows: DataFrame, key: Sequence[str], last_id: int, group_columns: Sequence[str]
) -> DataFrame | None:
    """Assign ids like ``assign_surrogate_ids``, clustering rows by group in the same shuffle.

    ``group_columns`` must have low cardinality. Each group gets dedicated buckets in proportion to
    its size. Returns None if there are too few rows.
    """
    group_hash = f"xxhash64({', '.join(group_columns)})"
    group_sizes = sorted(
        rows.selectExpr(f"{group_hash} AS digest").groupBy("digest").count().collect()
    )
    if not can_fill_buckets(sum(size for _, size in group_sizes)):
        return None
    bucket_ranges, num_buckets = [], 0
    for hash_value, size in group_sizes:
        group_buckets = -(-size // ROWS_PER_LANE)
        bucket_ranges.append(f"{hash_value}L, array({num_buckets}, {group_buckets})")
        num_buckets += group_buckets
    range_expr = f"map({', '.join(bucket_ranges)})[{group_hash}]"
    bucket_expr = f"{range_expr}[0] + pmod(xxhash64({', '.join(key)}), {range_expr}[1])"
    return _assign_interleaved_ids(rows, key, last_id, bucket_expr, num_buckets)


def assign_sequential_ids(
    rows: DataFrame, order: Sequence[str], last_id: int
) -> DataFrame:
    """Number rows from ``last_id + 1`` in the given order, without gaps."""
    numbered = order_within_key(rows, [], order).annotate(_number=running_count()).rows
    return numbered.selectExpr(f"{last_id}L + _number AS id", *rows.columns)
