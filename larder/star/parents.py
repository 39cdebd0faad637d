"""Resolve parent surrogate keys and defer rows with late-arriving parents."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame

from larder.functions.expressions import first_matching_label
from larder.operators.joins import lookup, union_all
from larder.operators.merge import restate, within
from larder.operators.parallelism import estimate_size_bytes
from larder.session import run_in_parallel
from larder.storage.scratch import materialize
from larder.storage.table import Table, TableSpec
from larder.storage.warehouse import Warehouse


@dataclass(frozen=True)
class ParentLookup:
    """A surrogate key lookup against a parent table.

    Attributes:
        role: The prefix of the added ``<role>_sk`` column, and the ``missing_parent`` label.
        table: The parent table, joined on its key.
        column: The join key column in the child rows.
        id_column: The column of ``table`` that holds the surrogate key.
        carried: Additional columns to select from ``table``.
        listed_in: The array of keys in a pending row that references several such parents.
    """

    role: str
    table: TableSpec
    column: str
    id_column: str = "id"
    carried: tuple[str, ...] = ()
    listed_in: str | None = None

    @property
    def awaited(self) -> str:
        """SQL expression for the parent keys that a pending row references, as a string array."""
        return f"CAST({self.listed_in or f'array({self.column})'} AS array<string>)"

    def arrivals(
        self, warehouse: Warehouse, processed_versions: Mapping[str, int]
    ) -> DataFrame:
        """Return the parent keys written since ``processed_versions``, as strings."""
        (key,) = self.table.key
        changed_df = warehouse.table(self.table).changed_since(
            processed_versions.get(self.table.name, 0)
        )
        return changed_df.selectExpr(
            f"'{self.role}' AS missing_parent", f"string({key}) AS awaited"
        )


def resolve_parent_keys(
    warehouse: Warehouse,
    df: DataFrame,
    *parents: ParentLookup,
    keys: DataFrame | None = None,
) -> DataFrame:
    """Add parent surrogate keys, and set ``missing_parent`` to the first unmatched parent's role.

    A large parent table is first pruned to the keys in ``df``, or in ``keys`` if the caller has a
    cheaper source. A backfill needs most of the parent table anyway, so it does a full scan.
    """
    resolved_df = df
    for parent in parents:
        (key,) = parent.table.key
        lookup_keys = (df if keys is None else keys).selectExpr(
            f"{parent.column} AS {key}"
        )
        table = warehouse.table(parent.table)
        parent_df = table.read()
        if 2 * estimate_size_bytes(lookup_keys) < estimate_size_bytes(
            parent_df.select(key)
        ):
            parent_df = table.read_near(lookup_keys)
        surrogate_keys = parent_df.selectExpr(
            f"{key} AS {parent.column}",
            f"{parent.id_column} AS {parent.role}_sk",
            *parent.carried,
        )
        resolved_df = lookup(resolved_df, surrogate_keys, [parent.column])
    missing_parent_expr = first_matching_label(
        {parent.role: f"{parent.role}_sk IS NULL" for parent in parents}
    )
    return resolved_df.selectExpr("*", f"{missing_parent_expr} AS missing_parent")


def build_pending_spec(
    target: TableSpec, columns: Mapping[str, str], *key: str
) -> TableSpec:
    """Build the pending table spec for ``target``; ``missing_parent`` holds the deferral reason."""
    return TableSpec(
        f"{target.name}_waiting", {**columns, "missing_parent": "string"}, key
    )


def _find_retryable_rows(
    warehouse: Warehouse,
    pending_table: Table,
    parents: Sequence[ParentLookup],
    processed_versions: Mapping[str, int],
) -> DataFrame:
    when_clauses = " ".join(
        f"WHEN '{parent.role}' THEN {parent.awaited}" for parent in parents
    )
    pending_df = pending_table.read().selectExpr(
        "*", f"explode(CASE missing_parent {when_clauses} END) AS awaited"
    )
    new_keys = union_all(
        parent.arrivals(warehouse, processed_versions) for parent in parents
    )
    retryable_df = lookup(pending_df, new_keys, new_keys.columns, "left_semi").drop(
        *new_keys.columns
    )
    return retryable_df.dropDuplicates(list(pending_table.spec.key))


@contextmanager
def with_woken(
    warehouse: Warehouse,
    incoming_df: DataFrame,
    pending_table: Table,
    parents: Sequence[ParentLookup],
) -> Iterator[DataFrame]:
    """Yield the union of incoming rows and pending rows whose missing parent has arrived.

    Parent table versions are saved only when the block succeeds, so the same rows are retried
    after a failure.
    """
    processed_versions = warehouse.cursors.get(pending_table.spec.name)
    current_versions = warehouse.versions(*(parent.table for parent in parents))
    columns = [name for name in pending_table.spec.columns if name != "missing_parent"]
    df = incoming_df.selectExpr(*columns)
    if pending_table.has_rows() and processed_versions != current_versions:
        df = df.unionByName(
            materialize(
                _find_retryable_rows(
                    warehouse, pending_table, parents, processed_versions
                )
            )
        )
    yield df
    warehouse.cursors.save(pending_table.spec.name, **current_versions)


def update_pending_rows(
    pending_table: Table, resolved_df: DataFrame, once: Callable[[], None]
) -> None:
    """Add the rows that still have a missing parent to the pending table, and remove resolved ones.

    Resolved rows are removed only after the ``once`` callback has written them, so a failure in
    between loses no data. Rows that remain pending are left in place.
    """
    pending_df = resolved_df.where("missing_parent IS NOT NULL").dropDuplicates(
        list(pending_table.spec.key)
    )
    if pending_table.has_rows():
        once()
        restate(
            pending_table,
            pending_df,
            within(resolved_df.select(*pending_table.spec.key).distinct()),
        )
    else:
        run_in_parallel(
            pending_table.spark, once, lambda: pending_table.append(pending_df)
        )


def store_or_defer(
    warehouse: Warehouse,
    incoming_df: DataFrame,
    pending_spec: TableSpec,
    parents: tuple[ParentLookup, ...],
    store_rows: Callable[[Warehouse, DataFrame], None],
) -> None:
    """Store the incoming and pending rows whose parents exist, and defer the rest to a later run."""
    pending_table = warehouse.table(pending_spec)
    with with_woken(warehouse, incoming_df, pending_table, parents) as df:
        resolved_df = materialize(resolve_parent_keys(warehouse, df, *parents))
        matched_df = resolved_df.where("missing_parent IS NULL").drop("missing_parent")
        update_pending_rows(
            pending_table, resolved_df, once=lambda: store_rows(warehouse, matched_df)
        )
