"""Star schema load jobs. Each loads its parent tables first and returns the stored rows."""

from pyspark.sql import DataFrame, SparkSession

from larder.staging.landing import open_sources
from larder.star import layer, tables
from larder.star.integrity import build_integrity_report, require_integrity
from larder.star.strict import load_order_prefix, load_payment_prefix
from larder.storage.scratch import materialize
from larder.storage.warehouse import Warehouse


def _run_loads(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None, *loads: layer.Load
) -> Warehouse:
    warehouse = Warehouse(spark, warehouse_dir)
    layer.load_star(warehouse, open_sources(spark, source_dir), loads)
    return warehouse


def dim_users(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the customer dimension: one row per login, with its latest owner and name."""
    warehouse = _run_loads(spark, source_dir, warehouse_dir, layer.USERS)
    return warehouse.read(tables.DIM_USERS).selectExpr(
        "id", "user_login", "user_id", "user_name"
    )


def dim_restaurants(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the restaurant dimension: the first-seen name, valid until the first update."""
    warehouse = _run_loads(spark, source_dir, warehouse_dir, layer.RESTAURANTS)
    return warehouse.read(tables.DIM_RESTAURANTS).drop(
        "opening_load_seq", "closing_load_seq"
    )


def dim_timestamps(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the time dimension: one row per distinct second with a finished order or a delivery."""
    warehouse = _run_loads(
        spark, source_dir, warehouse_dir, layer.ORDER_TIMES, layer.DELIVERY_TIMES
    )
    return warehouse.read(tables.DIM_TIMESTAMPS)


def dim_products(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the product dimension from the menus, keeping each product's first version."""
    warehouse = _run_loads(
        spark, source_dir, warehouse_dir, layer.RESTAURANTS, layer.PRODUCTS
    )
    return warehouse.read(tables.DIM_PRODUCTS).drop(
        "restaurant_sk", "load_seq", "position"
    )


def dim_couriers(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the courier dimension, keeping each courier's first-seen name."""
    return _run_loads(spark, source_dir, warehouse_dir, layer.COURIERS).read(
        tables.DIM_COURIERS
    )


def dim_orders(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load finished orders with their restaurant, customer and time, applying later updates."""
    warehouse = _run_loads(
        spark, source_dir, warehouse_dir, *layer.ORDERS.after, layer.ORDERS
    )
    return warehouse.read(tables.DIM_ORDERS).selectExpr(
        "id", "order_key", "order_status", "restaurant_id", "user_id", "order_ts"
    )


def fct_deliveries(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load typed, deduplicated delivery facts linked to the courier and time dimensions."""
    warehouse = _run_loads(
        spark, source_dir, warehouse_dir, *layer.DELIVERIES.after, layer.DELIVERIES
    )
    deliveries = warehouse.read(tables.FCT_DELIVERIES)
    return deliveries.drop("courier_sk", "timestamp_sk", "load_seq", "delivery_month")


def fct_product_sales(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load sales facts from payment events, accepting either all of an event's lines or none."""
    warehouse = _run_loads(
        spark, source_dir, warehouse_dir, *layer.SALES_DEPENDENCIES, layer.SALES
    )
    return warehouse.read(tables.FCT_PRODUCT_SALES).selectExpr(
        "id", *tables.SALE_COLUMNS
    )


def load_star_schema(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load all dimensions and facts and return the integrity report, raising on a key violation."""
    warehouse = _run_loads(spark, source_dir, warehouse_dir, *layer.ALL_STAR_LOADS)
    report = materialize(build_integrity_report(warehouse))
    require_integrity(report)
    return report.drop("distinct_keys")


def load_orders_until_gap(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load order versions in arrival order until one has a missing parent; return the queue."""
    warehouse = _run_loads(spark, source_dir, warehouse_dir, *layer.ORDERS.after)
    queue = load_order_prefix(
        warehouse, open_sources(spark, source_dir).read("order_docs")
    )
    return queue.selectExpr("load_seq", "order_key", "state", "missing_parent")


def load_sales_until_gap(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load payments in id order until one can't be fully resolved; return the queue."""
    warehouse = _run_loads(spark, source_dir, warehouse_dir, *layer.SALES_DEPENDENCIES)
    queue = load_payment_prefix(
        warehouse, open_sources(spark, source_dir).read("bonus_outbox")
    )
    return queue.selectExpr(
        "event_id", "order_key", "line_count", "state", "missing_parent"
    )
