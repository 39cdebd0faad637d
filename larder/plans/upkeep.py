"""Warehouse maintenance: summarize rejected and pending rows, and find unused data folders."""

from pyspark.sql import DataFrame

from larder.functions.expressions import alias_expressions
from larder.operators.joins import union_all
from larder.star.deliveries import PENDING_DELIVERIES
from larder.star.layer import ALL_STAR_LOADS
from larder.star.orders import PENDING_ORDERS
from larder.star.products import PENDING_PRODUCTS
from larder.star.sales import PENDING_PAYMENTS
from larder.storage.table import TableSpec
from larder.storage.warehouse import Warehouse, build_rejects_spec

_PENDING_TABLES = (
    PENDING_PRODUCTS,
    PENDING_ORDERS,
    PENDING_DELIVERIES,
    PENDING_PAYMENTS,
)


def summarize_rejected_and_pending(warehouse: Warehouse) -> DataFrame:
    """Return counts and id ranges of rejected and pending star schema rows by table and reason."""

    def read_reasons(spec: TableSpec, state: str, reason_column: str) -> DataFrame:
        return warehouse.read(spec).selectExpr(
            f"'{spec.short_name}' AS table_name",
            f"'{state}' AS state",
            f"{reason_column} AS reason",
            f"{spec.key[0]} AS row_id",
        )

    rejected = [
        read_reasons(build_rejects_spec(load.name), "rejected", "reason")
        for load in ALL_STAR_LOADS
    ]
    pending = [
        read_reasons(spec, "waiting", "missing_parent") for spec in _PENDING_TABLES
    ]
    return (
        union_all(rejected + pending)
        .groupBy("table_name", "state", "reason")
        .agg(
            *alias_expressions(
                row_count="count(*)",
                first_row_id="min(row_id)",
                last_row_id="max(row_id)",
            )
        )
    )


def find_unused_folders(warehouse: Warehouse) -> list[str]:
    """Return the folders no longer referenced by any table's current version.

    They can be expired once every load has run again and no reader needs an earlier version.
    """
    return [
        folder for table in warehouse.stored_tables() for folder in table.superseded()
    ]
