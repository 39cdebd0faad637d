"""Denormalized tables for reporting tools: facts joined to their dimensions."""

from pyspark.sql import DataFrame

from larder.functions.expressions import first_matching_label, alias_expressions
from larder.functions.money import MONEY
from larder.functions.times import truncate_to_month
from larder.operators.joins import lookup
from larder.star.tables import DELIVERY_AMOUNT, TIMESTAMP_TYPE
from larder.star.views import Star
from larder.storage.table import TableSpec

WIDE_SALES = TableSpec(
    "reports/wide_sales",
    {
        "order_key": "string",
        "product_id": "string",
        "order_status": "string",
        "order_date": "date",
        "restaurant_id": "string",
        "restaurant_name": "string",
        "product_name": "string",
        "user_id": "string",
        "user_login": "string",
        "count": "int",
        "total_sum": MONEY,
        "bonus_payment": MONEY,
        "bonus_grant": MONEY,
        "order_month": "date",
    },
    key=("order_key", "product_id"),
    partition_by=("order_month",),
)

WIDE_DELIVERIES = TableSpec(
    "reports/wide_deliveries",
    {
        "delivery_id": "string",
        "order_id": "string",
        "courier_id": "string",
        "courier_name": "string",
        "delivery_ts": TIMESTAMP_TYPE,
        "delivery_month": "date",
        "rate": "double",
        "order_sum": DELIVERY_AMOUNT,
        "tip_sum": DELIVERY_AMOUNT,
        "restaurant_id": "string",
        "order_status": "string",
        "order_ts": TIMESTAMP_TYPE,
        "seconds_taken": "bigint",
    },
    key=("delivery_id",),
    partition_by=("delivery_month",),
)


def build_wide_sales(star: Star) -> DataFrame:
    """Join each sale to its dimensions, using the oldest login if a customer has several."""
    oldest_login = alias_expressions(user_login="min_by(user_login, first_load_seq)")
    sales = lookup(star.order_lines(), star.restaurants(), ["restaurant_id"])
    sales = lookup(sales, star.products(), ["product_id"])
    sales = lookup(
        sales, star.users().groupBy("user_id").agg(*oldest_login), ["user_id"]
    )
    return sales.selectExpr(
        "*",
        "CAST(order_ts AS date) AS order_date",
        f"{truncate_to_month('order_ts')} AS order_month",
    )


def build_wide_deliveries(star: Star) -> DataFrame:
    """Join each delivery to its courier's name and, if loaded, its order."""
    return lookup(star.delivered_orders(), star.couriers(), ["courier_id"])


def count_same_second_orders(deliveries: DataFrame, orders: DataFrame) -> DataFrame:
    """Count the orders placed in the same second as each delivery.

    Orders are aggregated before the join to avoid fan-out.
    """
    orders_per_second = orders.groupBy(*alias_expressions(delivery_ts="order_ts")).agg(
        *alias_expressions(placed="count(*)")
    )
    outcome_expr = first_matching_label(
        {"lost": "placed IS NULL", "kept": "placed = 1", "multiplied": "true"}
    )
    return lookup(deliveries, orders_per_second, ["delivery_ts"]).selectExpr(
        "delivery_id",
        "courier_id",
        "delivery_ts",
        "coalesce(placed, 0) AS matches",
        f"{outcome_expr} AS outcome",
    )
