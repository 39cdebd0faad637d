"""Load in strict arrival order, for consumers that must never see rows out of order.

A run stops at the first row with a missing parent, records it as the blocking row, and saves the
cursor just before it. The next run resumes from that row.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame

from larder.functions.expressions import literal
from larder.operators.batching import get_high_water_mark
from larder.session import run_in_parallel
from larder.star.orders import ORDER_PARENTS, finished_versions, store_orders
from larder.star.parents import resolve_parent_keys
from larder.star.sales import checked_payments, resolve_payments, store_sales
from larder.star.tables import DIM_ORDERS, FCT_PRODUCT_SALES
from larder.storage.cursors import LAST_ID
from larder.storage.scratch import materialize
from larder.storage.table import TableSpec
from larder.storage.warehouse import Warehouse


def build_blocker_spec(target: TableSpec) -> TableSpec:
    """Build the spec of the table that records any row blocking the strict load of ``target``."""
    columns = {"row_id": "bigint", "order_key": "string", "missing_parent": "string"}
    return TableSpec(f"{target.name}_blocker", columns, key=("row_id",))


def get_strict_cursor_key(target: TableSpec) -> str:
    """Return the strict load's cursor key, which is separate from that of the regular load."""
    return f"{target.name}_until_gap"


def _load_until_gap(
    warehouse: Warehouse,
    target: TableSpec,
    queue_df: DataFrame,
    sequence_column: str,
    store_prefix: Callable[[str], None],
) -> DataFrame:
    """Call ``store_prefix`` with the loadable rows' predicate; return the queue with ``state``."""
    unresolved_df = queue_df.where("missing_parent IS NOT NULL")
    blocker_seq = unresolved_df.selectExpr(f"min({sequence_column})").first()[0]
    is_loadable = (
        "true" if blocker_seq is None else f"{sequence_column} < {literal(blocker_seq)}"
    )
    is_blocking = (
        "false"
        if blocker_seq is None
        else f"{sequence_column} = {literal(blocker_seq)}"
    )
    blocker_df = queue_df.where(is_blocking).withColumnRenamed(
        sequence_column, "row_id"
    )
    *_, high_water_mark = run_in_parallel(
        warehouse.spark,
        lambda: store_prefix(is_loadable),
        lambda: warehouse.table(build_blocker_spec(target)).replace(blocker_df),
        lambda: get_high_water_mark(queue_df.where(is_loadable), sequence_column),
    )
    if high_water_mark is not None:
        warehouse.cursors.save(
            get_strict_cursor_key(target), **{LAST_ID: high_water_mark}
        )
    state_expr = f"CASE WHEN {is_loadable} THEN 'loaded' WHEN {is_blocking} THEN 'blocking' ELSE 'waiting' END"
    return queue_df.selectExpr("*", f"{state_expr} AS state")


def load_order_prefix(warehouse: Warehouse, order_docs: DataFrame) -> DataFrame:
    """Load finished order versions, stopping at the first with a missing parent.

    Returns the valid versions past the starting cursor, each with its load ``state``.
    """
    unread_df = warehouse.cursors.unread(
        get_strict_cursor_key(DIM_ORDERS), order_docs, "load_seq"
    )
    versions = finished_versions(unread_df)
    valid_versions = versions.where("problem IS NULL").drop("problem").distinct()
    queue_df, _ = run_in_parallel(
        warehouse.spark,
        lambda: materialize(
            resolve_parent_keys(warehouse, valid_versions, *ORDER_PARENTS)
        ),
        lambda: warehouse.reject(DIM_ORDERS.name, versions),
    )

    def store_prefix(predicate: str) -> None:
        store_orders(warehouse, queue_df.where(predicate))

    return _load_until_gap(warehouse, DIM_ORDERS, queue_df, "load_seq", store_prefix)


def load_payment_prefix(warehouse: Warehouse, outbox: DataFrame) -> DataFrame:
    """Load payment events, stopping at the first with a missing parent.

    Returns the valid events past the starting cursor, each with its load ``state``.
    """
    unread_df = warehouse.cursors.unread(
        get_strict_cursor_key(FCT_PRODUCT_SALES), outbox, "id"
    )
    payments = materialize(checked_payments(unread_df))
    resolved, _ = run_in_parallel(
        warehouse.spark,
        lambda: resolve_payments(warehouse, payments.where("problem IS NULL")),
        lambda: warehouse.reject(FCT_PRODUCT_SALES.name, payments, "event_id"),
    )
    queue_df = materialize(
        resolved.events.selectExpr(
            "event_id", "order_key", "size(lines) AS line_count", "missing_parent"
        ).distinct()
    )

    def store_prefix(predicate: str) -> None:
        store_sales(warehouse, resolved.lines.accepted.where(predicate))

    return _load_until_gap(
        warehouse, FCT_PRODUCT_SALES, queue_df, "event_id", store_prefix
    )
