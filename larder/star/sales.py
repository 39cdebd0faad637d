"""Sales facts: the latest accepted payment line per order and product.

A payment event is accepted atomically. It is deferred until its order and all its products are
loaded, without blocking other events.
"""

from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from larder.decoding.payments import (
    LINE_ITEM_FIELDS,
    decode_payments,
    explode_payment_lines,
)
from larder.functions.expressions import alias_expressions
from larder.operators.joins import lookup, sparse_join
from larder.operators.merge import incoming_is_later, upsert
from larder.operators.repeats import deduplicate_by_key
from larder.operators.versions import last_per_key
from larder.star.parents import (
    ParentLookup,
    update_pending_rows,
    resolve_parent_keys,
    build_pending_spec,
    with_woken,
)
from larder.star.tables import (
    DIM_ORDERS,
    DIM_PRODUCTS,
    FCT_PRODUCT_SALES,
    AFFECTED_DAYS,
)
from larder.storage.scratch import materialize_with_metrics
from larder.storage.table import to_ddl
from larder.storage.warehouse import Warehouse

_LINE_ORDER = ("event_id", "position")
_ORDER_LOOKUP = ParentLookup("order", DIM_ORDERS, "order_key")
_PRODUCT_LOOKUP = ParentLookup(
    "product", DIM_PRODUCTS, "product_id", listed_in="lines.product_id"
)

PENDING_PAYMENTS = build_pending_spec(
    FCT_PRODUCT_SALES,
    {
        "event_id": "bigint",
        "order_key": "string",
        "lines": f"array<struct<{to_ddl(LINE_ITEM_FIELDS)}>>",
    },
    "event_id",
)


def checked_payments(outbox: DataFrame) -> DataFrame:
    """Decode payment events for the fact table, with any validation error in ``problem``."""
    return decode_payments(outbox).selectExpr(
        "event_id", "order_id AS order_key", "lines", "problem", "payload"
    )


def extract_sale_lines(payments: DataFrame) -> DataFrame:
    """Explode payment events into lines, renaming columns to match the fact table."""
    lines = explode_payment_lines(payments).drop("product_name", "problem", "payload")
    return lines.withColumnsRenamed({"quantity": "count", "product_cost": "total_sum"})


@dataclass(frozen=True)
class ResolvedLines:
    """Materialized payment lines with ``missing_parent``, and the number of unresolved lines."""

    rows: DataFrame
    unresolved_count: int

    @classmethod
    def store(cls, lines: DataFrame) -> "ResolvedLines":
        """Materialize the lines to avoid recomputation, and count the unresolved ones."""
        materialized_df, metrics = materialize_with_metrics(
            lines, unresolved="count(missing_parent)"
        )
        return cls(materialized_df, metrics["unresolved"])

    @property
    def unresolved(self) -> DataFrame:
        """The lines with a missing parent."""
        return self.rows.where("missing_parent IS NOT NULL")

    @property
    def accepted(self) -> DataFrame:
        """The lines of events that have no unresolved lines."""
        lines = self.rows.drop("missing_parent")
        if not self.unresolved_count:
            return lines
        unresolved_events = self.unresolved.select("event_id").distinct()
        anti_join = partial(lookup, on=["event_id"], how="left_anti")
        return sparse_join(
            lines, unresolved_events, ["event_id"], self.unresolved_count, anti_join
        )


def standing_sales(accepted_lines: DataFrame) -> DataFrame:
    """Return the latest line per order and product. A duplicate replaces the earlier line."""
    return last_per_key(accepted_lines, ["order_key", "product_id"], _LINE_ORDER)


@dataclass(frozen=True)
class ResolvedPayments:
    """Valid payments after looking up their parents, both as ``events`` and as ``lines``."""

    events: DataFrame
    lines: ResolvedLines


def _join_lines_to_orders(warehouse: Warehouse, payments: DataFrame) -> DataFrame:
    """Join payment lines to orders, keeping rows narrow because they are shuffled repeatedly.

    The affected-day columns are set only on each event's first line, and omitted on initial load.
    """
    day_columns = (
        list(AFFECTED_DAYS.columns)
        if warehouse.table(FCT_PRODUCT_SALES).has_rows()
        else []
    )
    fields = ", ".join(
        f"lines.{name}" for name in LINE_ITEM_FIELDS if name != "product_name"
    )
    events = payments.selectExpr(
        "event_id", "order_key", f"arrays_zip({fields}) AS lines"
    )
    events = resolve_parent_keys(
        warehouse,
        events,
        replace(_ORDER_LOOKUP, carried=("booked_month", *day_columns)),
    )
    # An event with no matching order gets one null line, so it still appears after the explode.
    events = events.selectExpr(
        "* EXCEPT (lines, missing_parent)",
        "if(order_sk IS NULL, array(NULL), lines) AS lines",
    )
    first_line_columns = {
        name: expr(f"if(position = 1, {name}, NULL)") for name in day_columns
    }
    return extract_sale_lines(events).withColumns(first_line_columns)


def resolve_payments(warehouse: Warehouse, payments: DataFrame) -> ResolvedPayments:
    """Resolve order and product keys. An event's ``missing_parent`` is its first failed lookup."""
    resolved_df = resolve_parent_keys(
        warehouse,
        _join_lines_to_orders(warehouse, payments),
        _PRODUCT_LOOKUP,
        keys=extract_sale_lines(payments),
    )
    lines = ResolvedLines.store(resolved_df)
    missing_parent_expr = (
        f"min(if(order_sk IS NULL, '{_ORDER_LOOKUP.role}', missing_parent))"
    )
    unresolved_events = lines.unresolved.groupBy("event_id").agg(
        *alias_expressions(missing_parent=missing_parent_expr)
    )
    left_join = partial(lookup, on=["event_id"])
    events = sparse_join(
        payments, unresolved_events, ["event_id"], lines.unresolved_count, left_join
    )
    return ResolvedPayments(events, lines)


def store_sales(warehouse: Warehouse, accepted_lines: DataFrame) -> None:
    """Upsert accepted lines. A deferred line never overwrites a line from a later event."""
    table = warehouse.table(FCT_PRODUCT_SALES)
    day_columns = list(AFFECTED_DAYS.columns)
    if table.has_rows():
        affected_days = (
            accepted_lines.where("position = 1").select(*day_columns).distinct()
        )
        warehouse.table(AFFECTED_DAYS).append(affected_days)
    sales = deduplicate_by_key(
        accepted_lines.drop(*day_columns), table.spec.key, standing_sales
    )
    upsert(table, sales, when=incoming_is_later(*_LINE_ORDER))


def merge_sales(warehouse: Warehouse, payments: DataFrame) -> None:
    """Merge valid payments and retry pending ones. ``payments`` is read more than once."""
    pending_table = warehouse.table(PENDING_PAYMENTS)
    with with_woken(
        warehouse, payments, pending_table, (_ORDER_LOOKUP, _PRODUCT_LOOKUP)
    ) as events:
        resolved = resolve_payments(warehouse, events)
        accepted_lines = resolved.lines.accepted
        update_pending_rows(
            pending_table,
            resolved.events,
            once=lambda: store_sales(warehouse, accepted_lines),
        )
