"""Unique and foreign key checks, run as queries because Parquet enforces no constraints."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from larder.functions.expressions import alias_expressions
from larder.operators.joins import lookup

_MAX_EXAMPLES = 5


class ConstraintError(Exception):
    """Raised when data violates a constraint that a load is configured to enforce."""


def find_duplicate_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return duplicated non-null keys, with their row count in ``holders``."""
    key_counts = (
        df.dropna(subset=list(key))
        .groupBy(*key)
        .agg(*alias_expressions(holders="count(*)"))
    )
    return key_counts.where("holders > 1")


def find_orphan_keys(
    children: DataFrame, parents: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return non-null child keys with no parent, and their distinct row count in ``child_rows``."""
    parent_keys = parents.select(*key).distinct()
    orphans = lookup(children.dropna(subset=list(key)), parent_keys, key, "left_anti")
    return (
        orphans.distinct().groupBy(*key).agg(*alias_expressions(child_rows="count(*)"))
    )


def require_no_violations(violations: DataFrame, message: str) -> None:
    """Raise ``ConstraintError`` with a few example rows if there are any violations."""
    examples = violations.take(_MAX_EXAMPLES)
    if examples:
        raise ConstraintError(
            f"{message}, for example {[row.asDict() for row in examples]}"
        )
