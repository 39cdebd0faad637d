"""Selection of the first or last row per key.

These use aggregations rather than ranking windows, so partial aggregation reduces a hot key to one
row per task before the shuffle. Exact duplicates are removed in the same step.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from larder.functions.expressions import alias_expressions, struct_of


def _select_row_per_key(
    df: DataFrame, key: Sequence[str], order: Sequence[str], agg_fn: str
) -> DataFrame:
    value_columns = [
        name for name in df.columns if name not in key and name not in order
    ]
    selected = df.groupBy(*key).agg(
        *alias_expressions(_row=f"{agg_fn}({struct_of([*order, *value_columns])})")
    )
    return selected.selectExpr(
        *(name if name in key else f"_row.{name}" for name in df.columns)
    )


def last_per_key(df: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the row with the highest ``order`` per key, preserving its null values."""
    return _select_row_per_key(df, key, order, "max")


def first_per_key(df: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the row with the lowest ``order`` per key."""
    return _select_row_per_key(df, key, order, "min")
