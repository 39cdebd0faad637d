"""Validity intervals built from versions or snapshots, and point-in-time lookups against them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from larder.functions.expressions import alias_expressions, struct_of
from larder.functions.times import OPEN_END_TS
from larder.operators.ordered import (
    lead_value,
    order_within_key,
    last_non_null,
    lag_value,
    running_count,
)


def build_validity_intervals(
    versions: DataFrame,
    key: Sequence[str],
    time_column: str,
    tracked_columns: Sequence[str],
) -> DataFrame:
    """Build SCD Type 2 rows, merging a key's consecutive versions with equal ``tracked_columns``.

    ``versions`` must be unique by key and time. Intervals are numbered in ``version`` and span
    ``active_from`` (inclusive) to ``active_to`` (exclusive). The last one is open-ended and flagged
    ``is_current``.
    """
    tracked_struct = struct_of(tracked_columns)
    changes = (
        order_within_key(
            versions.select(*key, time_column, *tracked_columns), key, [time_column]
        )
        .annotate(_before=lag_value(tracked_struct))
        .where(f"NOT (_before <=> {tracked_struct})")
        .annotate(version=running_count(), _next=lead_value(time_column))
    )
    return changes.rows.selectExpr(
        *key,
        "version",
        *tracked_columns,
        f"{time_column} AS active_from",
        f"coalesce(_next, {OPEN_END_TS}) AS active_to",
        "_next IS NULL AS is_current",
    )


def diff_snapshots(
    snapshots: DataFrame, key: Sequence[str], value_expr: str, rank_expr: str
) -> DataFrame:
    """Compute the changes between consecutive full snapshots in a single aggregation.

    Each row identifies its snapshot in ``taken_at`` and the next one, if any, in ``next_at``.
    ``value_expr`` must not be null. Duplicate keys resolve to the highest ``rank_expr``. Returns
    the key, ``changed_at``, ``old_value`` and ``new_value``, null on the side that lacks the key.
    """
    stacked = snapshots.selectExpr(
        *key,
        f"{value_expr} AS _value",
        f"{rank_expr} AS _rank",
        "stack(2, taken_at, true, next_at, false) AS (changed_at, _is_new)",
    ).where("changed_at IS NOT NULL")
    compared = stacked.groupBy(*key, "changed_at").agg(
        *alias_expressions(
            old_value="max_by(_value, _rank) FILTER (WHERE NOT _is_new)",
            new_value="max_by(_value, _rank) FILTER (WHERE _is_new)",
        )
    )
    return compared.where("NOT (old_value <=> new_value)")


def interval_lookup(
    df: DataFrame, intervals: DataFrame, key: Sequence[str], time_column: str
) -> DataFrame:
    """Left join each row to the interval that has the same key and contains its timestamp.

    Intervals of one key must not overlap. Rows and intervals are unioned into one timeline, so the
    cost per key is the sum of their counts rather than the product.
    """
    value_columns = [
        name
        for name in intervals.columns
        if name not in (*key, "active_from", "active_to")
    ]
    interval_starts = intervals.selectExpr(
        *key,
        f"active_from AS {time_column}",
        "-1L AS _turn",
        f"{struct_of(['active_to', *value_columns])} AS _opens",
    )
    # Interval starts sort before rows with the same timestamp; the hash spreads ties across slices.
    probes = df.selectExpr("*", "shiftrightunsigned(xxhash64(*), 1) AS _turn")
    timeline = order_within_key(
        probes.unionByName(interval_starts, allowMissingColumns=True),
        key,
        [time_column, "_turn"],
    )
    forward_filled = timeline.annotate(_open=last_non_null("_opens")).rows.where(
        "_turn >= 0"
    )
    value_exprs = (
        f"if({time_column} < _open.active_to, _open.{name}, NULL) AS {name}"
        for name in value_columns
    )
    return forward_filled.selectExpr(*df.columns, *value_exprs)
