"""Uniqueness and foreign key checks for the stored star schema."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame

from larder.operators.constraints import require_no_violations
from larder.operators.joins import key_filter, lookup, union_all
from larder.session import run_in_parallel
from larder.star.tables import FOREIGN_KEYS, STAR_TABLES
from larder.storage.scratch import scratch_scope
from larder.storage.table import Table, TableSpec
from larder.storage.warehouse import Warehouse

_WORKFLOW = "star/integrity"
_VIOLATION_CONDITION = (
    "distinct_ids < row_count OR distinct_keys < row_count OR orphan_rows > 0"
)


def _get_foreign_key_columns(spec: TableSpec) -> list[str]:
    return [name for name in spec.columns if name in FOREIGN_KEYS]


def _compute_integrity_metrics(warehouse: Warehouse, spec: TableSpec) -> DataFrame:
    joined = warehouse.read(spec)
    orphan_conditions = ["false"]
    for column in _get_foreign_key_columns(spec):
        parents = warehouse.read(FOREIGN_KEYS[column])
        parent_ids = parents.selectExpr(f"id AS {column}", f"true AS has_{column}")
        joined = lookup(joined, parent_ids, [column])
        orphan_conditions.append(f"has_{column} IS NULL")
    return joined.selectExpr(
        f"'{spec.short_name}' AS table_name",
        "count(*) AS row_count",
        "count(DISTINCT id) AS distinct_ids",
        f"count(DISTINCT {', '.join(spec.key)}) AS distinct_keys",
        f"count_if({' OR '.join(orphan_conditions)}) AS orphan_rows",
    )


def build_integrity_report(warehouse: Warehouse) -> DataFrame:
    """Count the rows, distinct ids, distinct keys and orphan rows in each star schema table."""
    return union_all(
        _compute_integrity_metrics(warehouse, spec) for spec in STAR_TABLES
    )


def require_integrity(report: DataFrame) -> None:
    """Raise ``ConstraintError`` if the report shows duplicate keys or ids, or orphan rows."""
    require_no_violations(
        report.where(_VIOLATION_CONDITION), "the star breaks a key rule"
    )


def _extract_key_values(
    rows: DataFrame,
    spec: TableSpec,
    *,
    held: bool = False,
    references: Sequence[str] = (),
) -> DataFrame:
    """Unpivot the foreign key columns in ``references`` into one row per key value.

    If ``held`` is set, also include each row's own surrogate and natural keys.
    """

    def key_struct_expr(
        table_spec: TableSpec,
        row_count: int,
        id_expr: str = "NULL",
        key_expr: str = "NULL",
    ) -> str:
        return (
            f"struct('{table_spec.short_name}' AS table_name, bigint({id_expr}) AS id,"
            f" string({key_expr}) AS key, {row_count} AS holders)"
        )

    key_expr = " || ' ' || ".join(f"string({name})" for name in spec.key)
    unique_keys = (
        [key_struct_expr(spec, 1, "id"), key_struct_expr(spec, 1, key_expr=key_expr)]
        if held
        else []
    )
    foreign_keys = [key_struct_expr(FOREIGN_KEYS[name], 0, name) for name in references]
    return rows.selectExpr(f"inline(array({', '.join(unique_keys + foreign_keys)}))")


def _read_rows_for_changed_keys(
    table: Table, changes: Mapping[str, DataFrame], all_new: bool
) -> DataFrame:
    """Return a superset of the stored ids and keys used by ``changes``, in one narrow scan."""
    existing_keys = _extract_key_values(table.read(), table.spec, held=True)
    if all_new or table.is_small():
        return existing_keys
    changed_keys = []
    for spec in STAR_TABLES:
        is_same_table = spec == table.spec
        fk_columns = [
            name
            for name in _get_foreign_key_columns(spec)
            if FOREIGN_KEYS[name] == table.spec
        ]
        if spec.name in changes and (is_same_table or fk_columns):
            changed_keys.append(
                _extract_key_values(
                    changes[spec.name], spec, held=is_same_table, references=fk_columns
                )
            )
    return key_filter(union_all(changed_keys), ["id", "key"])(existing_keys)


def _find_key_violations(
    warehouse: Warehouse,
    changes: Mapping[str, DataFrame],
    verified_versions: Mapping[str, int],
) -> DataFrame:
    """Find ids and keys in changed rows that are null or don't match exactly one stored row."""
    changed_tables = [
        (changes[spec.name], spec) for spec in STAR_TABLES if spec.name in changes
    ]
    parent_names = {
        FOREIGN_KEYS[name].name
        for _, spec in changed_tables
        for name in _get_foreign_key_columns(spec)
    }
    read_steps = (
        partial(
            _read_rows_for_changed_keys,
            warehouse.table(spec),
            changes,
            not verified_versions.get(spec.name),
        )
        for spec in STAR_TABLES
        if spec.name in {*changes, *parent_names}
    )
    existing_keys = run_in_parallel(warehouse.spark, *read_steps)
    referenced_keys = [
        _extract_key_values(df, spec, references=_get_foreign_key_columns(spec))
        for df, spec in changed_tables
        if _get_foreign_key_columns(spec)
    ]
    all_keys = union_all(existing_keys + referenced_keys)
    key_counts = all_keys.groupBy("table_name", "id", "key").sum("holders")
    return key_counts.toDF(*all_keys.columns).where(
        "holders <> 1 OR (id IS NULL AND key IS NULL)"
    )


@scratch_scope()
def verify_changes(warehouse: Warehouse) -> None:
    """Validate the keys of rows written since the last successful check against all stored rows."""
    verified_versions = warehouse.cursors.get(_WORKFLOW)
    current_versions = warehouse.versions(*STAR_TABLES)
    changes = {
        spec.name: warehouse.table(spec).changed_since(
            verified_versions.get(spec.name, 0)
        )
        for spec in STAR_TABLES
        if current_versions[spec.name] != verified_versions.get(spec.name, 0)
    }
    if changes:
        require_no_violations(
            _find_key_violations(warehouse, changes, verified_versions),
            "the star breaks a key rule",
        )
        warehouse.cursors.save(_WORKFLOW, **current_versions)
