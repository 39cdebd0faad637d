"""Merge operations that apply an incremental batch to a stored table.

Every merge takes rows that are unique by the table's key, writes only those that differ from the
stored rows, and returns the number written. Merges are therefore idempotent.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from larder.functions.expressions import struct_of
from larder.operators.joins import lookup, union_all
from larder.operators.surrogates import assign_sequential_ids
from larder.storage.scratch import scratch_scope
from larder.storage.table import DELETED_COLUMN, FOLDER_COLUMN, Table, TableSpec

# Reads a subset of a table, in the same format as ``Table.located``.
Scope = Callable[[Table], DataFrame]


def join_old_and_new(
    old: DataFrame, new: DataFrame, key: Sequence[str], how: str = "full"
) -> DataFrame:
    """Join two versions of a table on their key, exposing columns as ``old.x`` and ``new.x``.

    ``old._present`` and ``new._present`` are null where that side lacks the key.
    """
    equality_op = "<=>" if how == "full" else "="
    join_condition = expr(
        " AND ".join(f"new.{name} {equality_op} old.{name}" for name in key)
    )
    old, new = (side.selectExpr("*", "true AS _present") for side in (old, new))
    return new.alias("new").join(old.alias("old"), join_condition, how)


def change_condition(columns: Sequence[str]) -> str:
    """Build a null-safe condition that is true if one side is missing or any column differs."""
    unchanged = " AND ".join(
        f"new.{name} <=> old.{name}" for name in ("_present", *columns)
    )
    return f"NOT ({unchanged})"


def _compare(order: Sequence[str], operator: str) -> str:
    new, old = (
        ", ".join(f"{side}.{name}" for name in order) for side in ("new", "old")
    )
    return f"({new}) {operator} ({old})"


def incoming_is_later(*order: str) -> str:
    """Build a merge condition that is true if the incoming row sorts after the stored row."""
    return _compare(order, ">")


def incoming_is_earlier(*order: str) -> str:
    """Build a merge condition that is true if the incoming row sorts before the stored row."""
    return _compare(order, "<")


def _conform_to_schema(spec: TableSpec, rows: DataFrame) -> DataFrame:
    return rows.selectExpr(*spec.typed(rows, spec.supplied))


def _select_changed_rows(
    spec: TableSpec, joined: DataFrame, keep: Sequence[str], *extra_exprs: str
) -> DataFrame:
    update_columns = [
        name for name in spec.supplied if name not in spec.key and name not in keep
    ]
    return joined.where(change_condition(update_columns)).selectExpr(
        *(["old.id"] if spec.surrogate else []),
        *(
            f"if(old._present, old.{name}, new.{name}) AS {name}"
            for name in (*spec.key, *keep)
        ),
        *(f"new.{name}" for name in update_columns),
        f"new._present IS NULL AS {DELETED_COLUMN}",
        f"old.{FOLDER_COLUMN}",
        *extra_exprs,
    )


def _change_images_expr(columns: Sequence[str]) -> str:
    new, old = (
        struct_of(f"{side}.{name}" for name in columns) for side in ("new", "old")
    )
    return f"if(old._present, array({new}, {old}), array({new}))"


@scratch_scope()
def upsert(
    table: Table,
    rows: DataFrame,
    *,
    when: str = "true",
    keep: Sequence[str] = (),
    touched: Table | None = None,
) -> int:
    """Insert new keys and overwrite existing ones, even with nulls. Surrogate ids are preserved.

    Args:
        when: A condition on ``new`` and ``old`` that an update must meet, such as
            ``incoming_is_later(...)``.
        keep: Columns that are set on insert and never updated.
        touched: A change log table, written first, that receives the before and after images of
            every changed row, limited to its own columns. The initial load of an empty table
            affects every row and logs nothing.
    """
    spec = table.spec
    rows = _conform_to_schema(spec, rows)
    if not table.has_rows():
        return table.insert(rows)
    image_exprs = (
        [f"{_change_images_expr(touched.spec.supplied)} AS _states"] if touched else []
    )
    joined_parts = (
        join_old_and_new(old, new, spec.key, "left") for old, new in table.pair_up(rows)
    )
    changes = union_all(
        _select_changed_rows(
            spec, joined.where(f"old._present IS NULL OR {when}"), keep, *image_exprs
        )
        for joined in joined_parts
    )
    if touched is None:
        return table.apply(changes)
    return table.apply(
        changes,
        announce=lambda changed_df: touched.append(
            changed_df.selectExpr("inline(_states)").distinct()
        ),
    )


@scratch_scope()
def insert_missing(
    table: Table, rows: DataFrame, *, number_by: Sequence[str] = ()
) -> int:
    """Insert the rows whose key isn't stored yet; the first write wins.

    With ``number_by``, surrogate ids follow that order and have no gaps.
    """
    rows = _conform_to_schema(table.spec, rows)
    if table.has_rows():
        rows = rows.join(table.read_near(rows), list(table.spec.key), "left_anti")
    if number_by:
        return table.append(
            assign_sequential_ids(rows, number_by, table.state().last_id)
        )
    return table.insert(rows)


@scratch_scope()
def restate(
    table: Table,
    rows: DataFrame,
    scope: Scope = Table.located,
    *,
    keep: Sequence[str] = (),
) -> int:
    """Synchronize a subset of the table with ``rows``: upsert them and delete unmatched rows.

    Args:
        scope: Reads the stored rows of that subset, by default all. It must cover ``rows``.
        keep: Columns that are set on insert and never updated.
    """
    spec = table.spec
    rows = _conform_to_schema(spec, rows)
    if not table.has_rows():
        return table.insert(rows)
    return table.apply(
        _select_changed_rows(spec, join_old_and_new(scope(table), rows, spec.key), keep)
    )


def scope_where(condition: str) -> Scope:
    """Return a scope that reads the stored rows matching a condition."""
    return lambda table: table.located().where(condition)


def within(group_keys: DataFrame) -> Scope:
    """Return a scope that reads exactly the stored rows matching the distinct ``group_keys``."""

    def read_matching_rows(table: Table) -> DataFrame:
        return lookup(
            table.located(group_keys, group_keys.columns),
            group_keys,
            group_keys.columns,
            "left_semi",
        )

    return read_matching_rows
