"""Jobs that replay source tables through a streaming query and return its output table.

Each job stops its query after every batch and resumes from the checkpoint. To consume a live inbox
instead, start the same flow from ``larder.streaming.flows``.
"""

from pyspark.sql import DataFrame, SparkSession

from larder.history.orders import CURRENT_ORDERS
from larder.history.restaurants import NAME_HISTORY
from larder.marts.ledger import MONTHLY_LEDGER
from larder.marts.payouts import union_payouts
from larder.marts.settlement import read_settlement
from larder.staging.landing import open_sources
from larder.star.layer import COURIERS, PRODUCTS, RESTAURANTS, USERS, Load, load_star
from larder.star.tables import FCT_PRODUCT_SALES, SALE_COLUMNS
from larder.storage.warehouse import Warehouse
from larder.streaming import flows
from larder.streaming.flow import Flow
from larder.streaming.matching import ORDER_MATCHES
from larder.streaming.windows import PAYMENT_WINDOWS

DEFAULT_NUM_BATCHES = 3

_SALES_DIMENSIONS = (USERS, RESTAURANTS, PRODUCTS)


def _replay_stream(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None,
    batches: int,
    flow: Flow,
    dimensions: tuple[Load, ...] = (),
) -> Warehouse:
    warehouse = Warehouse(spark, warehouse_dir)
    sources = open_sources(spark, source_dir)
    load_star(warehouse, sources, dimensions)
    flow.replay(warehouse, sources, batches)
    return warehouse


def stream_warehouse(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Maintain the full star schema and both marts, handling late-arriving parent records."""
    warehouse = _replay_stream(
        spark, source_dir, warehouse_dir, batches, flows.WAREHOUSE
    )
    return union_payouts(
        read_settlement(warehouse), warehouse.read(MONTHLY_LEDGER.table)
    )


def stream_append_events(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Stream outbox events into staging exactly once, however late they or their duplicates arrive."""
    warehouse = _replay_stream(spark, source_dir, warehouse_dir, batches, flows.EVENTS)
    return warehouse.read(flows.STREAMED_EVENTS).drop("event_month")


def stream_upsert_orders(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Upsert the stream of order versions into the current orders table."""
    return _replay_stream(spark, source_dir, warehouse_dir, batches, flows.ORDERS).read(
        CURRENT_ORDERS
    )


def stream_restaurants_history(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Maintain restaurant name history from a stream of out-of-order versions."""
    warehouse = _replay_stream(
        spark, source_dir, warehouse_dir, batches, flows.RESTAURANT_NAMES
    )
    return warehouse.read(NAME_HISTORY)


def stream_product_sales(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Load sales from payment and order streams, deferring each payment until its order is final."""
    warehouse = _replay_stream(
        spark, source_dir, warehouse_dir, batches, flows.SALES, _SALES_DIMENSIONS
    )
    return warehouse.read(FCT_PRODUCT_SALES).selectExpr(*SALE_COLUMNS)


def stream_settlement(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Update the daily settlement as orders, cancellations and corrections arrive."""
    return read_settlement(
        _replay_stream(
            spark,
            source_dir,
            warehouse_dir,
            batches,
            flows.SETTLEMENT_FLOW,
            _SALES_DIMENSIONS,
        )
    )


def stream_courier_ledger(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Update each courier's monthly earnings from the delivery stream."""
    warehouse = _replay_stream(
        spark,
        source_dir,
        warehouse_dir,
        batches,
        flows.COURIER_LEDGER_FLOW,
        (COURIERS,),
    )
    return warehouse.read(MONTHLY_LEDGER.table)


def stream_order_delivery_match(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Join the order and delivery streams, flagging closed orders not delivered within 90 minutes."""
    return _replay_stream(
        spark, source_dir, warehouse_dir, batches, flows.ORDER_MATCHES_FLOW
    ).read(ORDER_MATCHES)


def stream_bonus_balances(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Maintain each loyalty account's current balance and rank from the event stream."""
    warehouse = _replay_stream(
        spark, source_dir, warehouse_dir, batches, flows.ACCOUNTS_FLOW
    )
    return warehouse.read(flows.ACCOUNT_STATES)


def stream_payment_windows(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Aggregate streamed payments and points over one-hour windows that slide every 15 minutes."""
    return _replay_stream(
        spark, source_dir, warehouse_dir, batches, flows.PAYMENT_WINDOWS_FLOW
    ).read(PAYMENT_WINDOWS)
