"""Incremental reads in size-limited batches, ordered by an id or timestamp column."""

from datetime import datetime

from pyspark.sql import DataFrame

from larder.functions.expressions import literal
from larder.operators.parallelism import estimate_scan_tasks

Position = int | datetime

# Maximum number of upstream tasks whose top-k rows are merged by a single task.
_FAN_IN = 64

# Spark stores the row index within a partition in the low bits of ``monotonically_increasing_id``.
_ROW_INDEX_IN_PARTITION = f"monotonically_increasing_id() % {1 << 33}"


def filter_after_cursor(
    source: DataFrame, column: str, cursor: Position | None
) -> DataFrame:
    """Return rows strictly after the cursor, or all if it is None. The filter is pushed down."""
    return source if cursor is None else source.where(f"{column} > {literal(cursor)}")


def get_high_water_mark(rows: DataFrame, column: str) -> Position | None:
    """Return the maximum value of a column, or None if it has no values."""
    return rows.selectExpr(f"max({column})").first()[0]


def _take_oldest(rows: DataFrame, column: str, count: int) -> DataFrame:
    """Return the ``count`` oldest rows, using a fully parallel scan and a top-k tree reduction."""
    num_tasks = estimate_scan_tasks(rows)
    while num_tasks > _FAN_IN:
        num_tasks = -(-num_tasks // _FAN_IN)
        local_top_k = rows.sortWithinPartitions(column).where(
            f"{_ROW_INDEX_IN_PARTITION} < {count}"
        )
        rows = local_top_k.repartition(num_tasks)
    return rows.orderBy(column).limit(count)


def find_batch_end(rows: DataFrame, column: str, size: int | None) -> Position | None:
    """Return the last position among the ``size`` oldest distinct rows, or all rows if None.

    Deduplicating the whole backlog would require a full shuffle, so a top-k scan of twice the
    batch size is tried first. It contains a full batch unless the input has too few rows or too
    many duplicates.
    """
    if size is None:
        return get_high_water_mark(rows, column)
    if size < 1:
        raise ValueError("a batch holds at least one row")
    for candidates in (_take_oldest(rows, column, 2 * size), rows):
        oldest = _take_oldest(candidates.distinct(), column, size)
        row_count, batch_end = oldest.selectExpr("count(*)", f"max({column})").first()
        if row_count in (0, size):
            break
    return batch_end


def get_next_batch(
    source: DataFrame, column: str, cursor: Position | None, size: int
) -> DataFrame:
    """Return the ``size`` oldest distinct rows after the cursor, plus any ties with the last."""
    unread = filter_after_cursor(source, column, cursor)
    batch_end = find_batch_end(unread, column, size)
    if batch_end is None:
        return unread.limit(0)
    return unread.where(f"{column} <= {literal(batch_end)}").distinct()


def split_by_id_range(rows: DataFrame, column: str, count: int) -> list[DataFrame]:
    """Split rows into ``count`` ascending id ranges with roughly equal row counts."""
    if count < 2:
        return [rows]
    probabilities = [i / count for i in range(1, count)]
    bounds = [int(bound) for bound in rows.approxQuantile(column, probabilities, 0.01)]
    *parts, last_part = (
        filter_after_cursor(rows, column, lower) for lower in (None, *bounds)
    )
    return [
        *(
            part.where(f"{column} <= {literal(upper)}")
            for part, upper in zip(parts, bounds)
        ),
        last_part,
    ]
