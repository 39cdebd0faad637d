"""Matching of closed orders to deliveries completed within the SLA."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from larder.decoding.documents import CLOSED
from larder.functions.text import parse_timestamp
from larder.functions.times import time_bucket
from larder.operators.merge import insert_missing, restate, within
from larder.session import run_in_parallel
from larder.storage.table import TableSpec
from larder.storage.warehouse import Warehouse

DELIVERY_SLA_SECONDS = 90 * 60

_ORDER_COLUMNS = {"order_key": "string", "order_date": "timestamp_ntz"}
_DELIVERY_COLUMNS = {
    "order_key": "string",
    "delivery_id": "string",
    "delivery_ts": "timestamp_ntz",
}

SEEN_ORDERS = TableSpec("reports/match_orders", _ORDER_COLUMNS, tuple(_ORDER_COLUMNS))
SEEN_DELIVERIES = TableSpec(
    "reports/match_handovers", _DELIVERY_COLUMNS, tuple(_DELIVERY_COLUMNS)
)
ORDER_MATCHES = TableSpec(
    "reports/order_delivery_matches",
    {**_ORDER_COLUMNS, **_DELIVERY_COLUMNS, "on_time": "boolean"},
    key=tuple(_ORDER_COLUMNS | _DELIVERY_COLUMNS),
    monthly_by="order_date",
)


def match_on_time_deliveries(orders: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Left join each order to all of its deliveries within the SLA.

    A delivery can only match orders in its own time bucket or the previous one. Joining on the
    bucket avoids a Cartesian product for order keys with many dates and many deliveries.
    """
    delivery_bucket = time_bucket("delivery_ts", DELIVERY_SLA_SECONDS)
    bucketed_deliveries = deliveries.selectExpr(
        "order_key AS delivered_key",
        "delivery_id",
        "delivery_ts",
        f"explode(array({delivery_bucket} - 1, {delivery_bucket})) AS slot",
    )
    join_condition = expr(
        f"order_key = delivered_key AND slot = {time_bucket('order_date', DELIVERY_SLA_SECONDS)} AND"
        f" delivery_ts BETWEEN order_date AND order_date + INTERVAL {DELIVERY_SLA_SECONDS} SECONDS"
    )
    return orders.join(bucketed_deliveries, join_condition, "left").selectExpr(
        *ORDER_MATCHES.key, "delivery_id IS NOT NULL AS on_time"
    )


def merge_matches(
    warehouse: Warehouse, order_docs: DataFrame, delivery_records: DataFrame
) -> None:
    """Persist new closed orders and deliveries, then recompute matches for the affected orders."""
    orders = order_docs.where(f"final_status = '{CLOSED}'").selectExpr(
        "_id AS order_key", "order_date"
    )
    deliveries = delivery_records.selectExpr(
        "order_id AS order_key",
        "delivery_id",
        f"{parse_timestamp('delivery_ts')} AS delivery_ts",
    )
    orders, deliveries = orders.dropna(), deliveries.dropna()
    seen_orders = warehouse.table(SEEN_ORDERS)
    seen_deliveries = warehouse.table(SEEN_DELIVERIES)
    run_in_parallel(
        warehouse.spark,
        lambda: insert_missing(seen_orders, orders.distinct()),
        lambda: insert_missing(seen_deliveries, deliveries.distinct()),
    )
    read_affected = within(
        orders.select("order_key").union(deliveries.select("order_key")).distinct()
    )
    matches = match_on_time_deliveries(
        read_affected(seen_orders), read_affected(seen_deliveries)
    )
    restate(warehouse.table(ORDER_MATCHES), matches, read_affected)
