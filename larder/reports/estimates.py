"""Approximate aggregations from fixed-size sketches, where exact ones would shuffle every row."""

from pyspark.sql import DataFrame

from larder.functions.expressions import alias_expressions
from larder.functions.times import truncate_to_month
from larder.operators.rollups import aggregate_by_restaurant_and_month
from larder.storage.table import TableSpec

# 2^14 registers give a standard error of 0.8%, and near-exact counts for small groups.
_REGISTER_BITS = 14

# Percentiles have a relative rank error of at most 1/2000.
_PERCENTILE_ACCURACY = 2_000

# The count error is at most 3.5 / 16,384 of all line items, about 0.02%.
_TRACKED_PRODUCTS = 12_000
_SKETCHES_PER_MERGE = 128

CUSTOMER_SKETCHES = TableSpec(
    "reports/customer_sketches",
    {
        "restaurant_id": "string",
        "order_month": "date",
        "orders_count": "bigint",
        "customers": "binary",
    },
    key=("restaurant_id", "order_month"),
)


def build_customer_sketches(orders: DataFrame) -> DataFrame:
    """Return the order count and a HyperLogLog sketch of customers per restaurant and month."""
    by_restaurant_month = orders.groupBy(
        "restaurant_id", *alias_expressions(order_month=truncate_to_month("order_ts"))
    )
    # Hash the id first, because the sketch ignores empty strings.
    sketch = f"hll_sketch_agg(xxhash64(user_id), {_REGISTER_BITS})"
    return by_restaurant_month.agg(
        *alias_expressions(orders_count="count(*)", customers=sketch)
    )


def estimate_active_customers(sketches: DataFrame) -> DataFrame:
    """Count orders and estimate distinct customers by restaurant and month, with subtotals.

    The input may have multiple sketches per restaurant and month, such as one from each load.
    """
    return aggregate_by_restaurant_and_month(
        sketches,
        "order_month",
        orders_count="sum(orders_count)",
        customers="hll_sketch_estimate(hll_union_agg(customers))",
    )


def estimate_delivery_percentiles(delivered_orders: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 delivery times per delivery month and order hour."""
    percentiles = f"percentile_approx(seconds_taken, array(0.5, 0.9, 0.99), {_PERCENTILE_ACCURACY})"
    return (
        delivered_orders.where("seconds_taken >= 0")
        .groupBy("delivery_month", *alias_expressions(order_hour="hour(order_ts)"))
        .agg(*alias_expressions(deliveries="count(*)", seconds=percentiles))
        .selectExpr(
            "* EXCEPT (seconds)",
            "seconds[0] AS p50_seconds",
            "seconds[1] AS p90_seconds",
            "seconds[2] AS p99_seconds",
        )
    )


def estimate_frequent_products(payments: DataFrame, min_share: float) -> DataFrame:
    """Return products estimated to account for at least ``min_share`` of all line items.

    Payments are deduplicated first. Per-partition sketches are merged in two stages, so no single
    task receives a sketch from every partition.
    """
    events = payments.selectExpr("event_id", "lines.product_id AS products").distinct()
    lines = events.selectExpr(
        "spark_partition_id() AS task", "explode(products) AS product_id"
    )
    sketch = f"approx_top_k_accumulate(product_id, {_TRACKED_PRODUCTS})"
    merged_sketch = f"approx_top_k_combine(sketch, {_TRACKED_PRODUCTS})"
    top_k = f"approx_top_k_estimate(sketch, {min(int(1 / min_share) + 1, _TRACKED_PRODUCTS)})"
    return (
        lines.groupBy(*alias_expressions(tasks=f"task div {_SKETCHES_PER_MERGE}"))
        .agg(*alias_expressions(sketch=sketch, lines="count(*)"))
        # Group by a constant so empty input yields no rows: combining zero sketches is an error.
        .groupBy(*alias_expressions(everything="true"))
        .agg(*alias_expressions(sketch=merged_sketch, total_lines="sum(lines)"))
        .selectExpr(f"inline({top_k}) AS (product_id, estimated_lines)", "total_lines")
        .where(f"estimated_lines >= {min_share} * total_lines")
    )
