"""Deduplication by key, optimized for inputs where most keys are already unique."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from larder.operators.joins import KeySketch
from larder.operators.parallelism import estimate_size_bytes

# Up to this size, a full shuffle is cheaper than finding the duplicate keys first.
SMALL_INPUT_BYTES = 8 << 20


def deduplicate_by_key(
    rows: DataFrame,
    key: Sequence[str],
    deduplicate_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return the same result as ``deduplicate_fn(rows)`` while shuffling less data.

    ``deduplicate_fn`` must keep one unmodified row per key. Only the key columns are shuffled to
    find duplicates, and rows with a unique key bypass the shuffle. ``rows`` is read three times,
    so it should be a scan of stored files.
    """
    if estimate_size_bytes(rows) <= SMALL_INPUT_BYTES:
        return deduplicate_fn(rows)
    key_counts = rows.groupBy(*key).count().toDF(*key, "_rows")
    duplicate_filter = KeySketch.of(key_counts.where("_rows > 1"), key)
    return deduplicate_fn(duplicate_filter.near(rows)).unionByName(
        duplicate_filter.apart(rows)
    )
