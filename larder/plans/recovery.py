"""Recovery drill: a series of incremental runs, one simulating a crash before cursors are saved."""

from collections.abc import Mapping
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from larder.functions.expressions import struct_of
from larder.marts.settlement import SETTLEMENT
from larder.operators.joins import union_all
from larder.plans.runs import run_warehouse
from larder.sources.catalog import Sources
from larder.star.tables import STAR_TABLES
from larder.storage.cursors import Cursors
from larder.storage.table import TableSpec
from larder.storage.warehouse import Warehouse

_MONITORED_TABLES = (*STAR_TABLES, SETTLEMENT.table)


class _UnsavedCursors(Cursors):
    """Cursor store with a no-op ``save``, simulating a crash before cursors are persisted."""

    def save(self, workflow: str, **values: Any) -> None:
        return None


def run_without_saving_cursors(
    spark: SparkSession, root: str, sources: Sources, as_of: datetime
) -> None:
    """Simulate a worst-case crash: write all data without advancing any cursor."""
    warehouse = Warehouse(spark, root)
    warehouse.cursors = _UnsavedCursors(warehouse.folder)
    run_warehouse(warehouse, sources, as_of)


def compute_table_growth(
    spec: TableSpec, snapshots: Mapping[int, DataFrame]
) -> DataFrame:
    """Count a table's rows per run, and those whose surrogate key differs from an earlier run.

    ``snapshots`` maps each run number to the table's contents after that run.
    """
    id_expr = "id" if spec.surrogate else "0 AS id"
    key_history = union_all(
        df.selectExpr(*spec.key, f"{run} AS run", id_expr)
        for run, df in snapshots.items()
    )
    running_window = f"OVER (PARTITION BY {', '.join(spec.key)} ORDER BY run)"
    run_structs = ", ".join(
        struct_of(
            [
                f"{run} AS run_number",
                f"'{spec.short_name}' AS table_name",
                f"count_if(run = {run}) AS row_count",
                f"count_if(run = {run} AND changed) AS changed_ids",
            ]
        )
        for run in snapshots
    )
    return (
        key_history.selectExpr(
            "run", f"min(id) {running_window} <> max(id) {running_window} AS changed"
        )
        .selectExpr(f"array({run_structs}) AS runs")
        .selectExpr("inline(runs)")
    )


def run_recovery_drill(
    warehouse: Warehouse,
    sources: Sources,
    first_run: datetime,
    second_run: datetime,
    third_run: datetime,
) -> DataFrame:
    """Run three loads, simulating a crash and restart in the second; return each table's growth.

    Every run reopens the warehouse, so only persisted state carries over. A final run with no new
    data checks idempotency: it must not change any monitored table's version.
    """
    spark, root = warehouse.spark, warehouse.root

    def run_and_snapshot(run_sources: Sources, as_of: datetime) -> dict[str, DataFrame]:
        run_warehouse(Warehouse(spark, root), run_sources, as_of)
        return {spec.name: warehouse.read(spec) for spec in _MONITORED_TABLES}

    snapshots = {1: run_and_snapshot(sources.seen_at(first_run), first_run)}
    second_run_sources = sources.seen_at(second_run)
    run_without_saving_cursors(spark, root, second_run_sources, second_run)
    snapshots[2] = run_and_snapshot(second_run_sources, second_run)
    snapshots[3] = run_and_snapshot(sources, third_run)
    versions = warehouse.versions(*_MONITORED_TABLES)
    run_and_snapshot(sources, third_run)
    if warehouse.versions(*_MONITORED_TABLES) != versions:
        raise RuntimeError("a run without new rows changed the warehouse")
    return union_all(
        compute_table_growth(
            spec, {run: tables[spec.name] for run, tables in snapshots.items()}
        )
        for spec in _MONITORED_TABLES
    )
