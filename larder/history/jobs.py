"""Jobs that upsert current-state tables and build history tables from record versions."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from larder.defaults import PREVIOUS_RUN
from larder.functions.expressions import literal
from larder.history import orders, restaurants
from larder.history.couriers import diff_courier_snapshots
from larder.history.ranks import RANK_HISTORY, build_rank_intervals
from larder.staging.landing import open_sources
from larder.storage.scratch import scratch_scope
from larder.storage.warehouse import Warehouse


def upsert_by_key(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    previous_run: datetime = PREVIOUS_RUN,
) -> DataFrame:
    """Upsert the order versions fetched since ``previous_run`` into the orders table.

    The last write wins and surrogate keys are preserved. An empty table is first backfilled with
    the versions fetched up to ``previous_run``. Returns every order with its merge action.
    """
    table = Warehouse(spark, warehouse_dir).table(orders.LAST_WRITTEN_ORDERS)
    order_docs = open_sources(spark, source_dir).read("order_docs")
    is_new = f"fetched_at > {literal(previous_run)}"
    if not table.version():
        orders.upsert_last_written_orders(table, order_docs.where(f"NOT {is_new}"))
    before = table.read()
    orders.upsert_last_written_orders(table, order_docs.where(is_new))
    return orders.classify_merge_actions(before, table.read())


def upsert_selected_columns(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    batches: int = 2,
) -> DataFrame:
    """Upsert menus into the price list in batches, updating prices but keeping original names."""
    warehouse = Warehouse(spark, warehouse_dir)
    spec = restaurants.PRICE_LIST
    restaurant_docs = open_sources(spark, source_dir).read("restaurant_docs")
    increment = warehouse.cursors.increment(spec.name, restaurant_docs, "load_seq")
    for batch in increment.parts(batches):
        restaurants.merge_price_list(warehouse.table(spec), batch)
    increment.commit()
    return warehouse.read(spec).drop("load_seq")


def assign_surrogate_keys(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    batches: int = 2,
) -> DataFrame:
    """Assign sequential ids to new orders by arrival, in batches, preserving existing ids."""
    warehouse = Warehouse(spark, warehouse_dir)
    spec = orders.ORDER_IDS
    order_docs = open_sources(spark, source_dir).read("order_docs")
    increment = warehouse.cursors.increment(spec.name, order_docs, "load_seq")
    for batch in increment.parts(batches):
        orders.assign_order_ids(warehouse.table(spec), batch)
    increment.commit()
    return warehouse.read(spec)


@scratch_scope()
def dim_restaurants_history(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    batches: int = 2,
) -> DataFrame:
    """Update the SCD Type 2 history of restaurant names in batches."""
    warehouse = Warehouse(spark, warehouse_dir)
    spec = restaurants.NAME_HISTORY
    restaurant_docs = open_sources(spark, source_dir).read("restaurant_docs")
    increment = warehouse.cursors.increment(spec.name, restaurant_docs, "load_seq")
    for batch in increment.parts(batches):
        restaurants.merge_name_history(warehouse, batch)
    increment.commit()
    return warehouse.read(spec)


@scratch_scope()
def product_price_history(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build each product's availability and price history from successive menu snapshots."""
    table = Warehouse(spark, warehouse_dir).table(restaurants.PRICE_HISTORY)
    restaurant_docs = open_sources(spark, source_dir).read("restaurant_docs")
    table.replace(restaurants.build_price_intervals(restaurant_docs))
    return table.read()


@scratch_scope()
def user_rank_history(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build each loyalty account's rank intervals from rank events, with their bonus percent."""
    table = Warehouse(spark, warehouse_dir).table(RANK_HISTORY)
    sources = open_sources(spark, source_dir)
    table.replace(
        build_rank_intervals(sources.read("bonus_outbox"), sources.read("bonus_ranks"))
    )
    return table.read()


def courier_snapshot_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare consecutive full snapshots to find added, removed and renamed couriers."""
    return diff_courier_snapshots(
        open_sources(spark, source_dir).read("courier_records")
    )


def order_status_transitions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate order status transitions and the time spent in each status by month."""
    return orders.aggregate_status_transitions(
        open_sources(spark, source_dir).read("order_docs")
    )
