"""The warehouse's streaming queries. Most reuse the merge logic of the batch loads."""

from pyspark.sql import DataFrame

from larder.functions.money import MONEY
from larder.functions.times import truncate_to_month
from larder.history.orders import CURRENT_ORDERS, merge_current_orders
from larder.history.restaurants import merge_name_history
from larder.marts.ledger import update_monthly_ledger
from larder.marts.settlement import update_settlement
from larder.operators.merge import insert_missing, upsert
from larder.reports.loyalty import account_states
from larder.session import run_in_parallel
from larder.sources.catalog import SCHEMAS
from larder.staging.tables import LOG_TABLES
from larder.star import layer
from larder.star.integrity import verify_changes
from larder.storage.table import TableSpec
from larder.storage.warehouse import Warehouse
from larder.streaming.flow import Flow
from larder.streaming.matching import merge_matches
from larder.streaming.windows import merge_payment_windows

# Duplicates of an event share its date, so deduplication only scans that month's partition.
STREAMED_EVENTS = TableSpec(
    "staging/streamed_events",
    {**SCHEMAS["bonus_outbox"], "event_date": "date", "event_month": "date"},
    key=("id",),
    partition_by=("event_month",),
    fixed_partitions=True,
)

ACCOUNT_STATES = TableSpec(
    "reports/account_states",
    {
        "user_id": "bigint",
        "balance": MONEY,
        "balance_ts": "timestamp_ntz",
        "rank_id": "bigint",
        "rank_ts": "timestamp_ntz",
        "peak_balance": MONEY,
    },
    key=("user_id",),
)


def _append_events(warehouse: Warehouse, outbox: DataFrame) -> None:
    events = outbox.dropDuplicates(["id"]).selectExpr(
        "*",
        "CAST(event_ts AS date) AS event_date",
        f"{truncate_to_month('event_ts')} AS event_month",
    )
    insert_missing(warehouse.table(STREAMED_EVENTS), events)


def _upsert_orders(warehouse: Warehouse, order_docs: DataFrame) -> None:
    merge_current_orders(warehouse.table(CURRENT_ORDERS), order_docs)


def _upsert_account_states(warehouse: Warehouse, changed_accounts: DataFrame) -> None:
    upsert(warehouse.table(ACCOUNT_STATES), changed_accounts)


def _load_sales(warehouse: Warehouse, order_docs: DataFrame, outbox: DataFrame) -> None:
    batch = {"order_docs": order_docs, "bonus_outbox": outbox}
    layer.merge_batch(warehouse, batch, layer.ORDER_TIMES, layer.ORDERS, layer.SALES)


def _process_settlement_batch(
    warehouse: Warehouse, order_docs: DataFrame, outbox: DataFrame
) -> None:
    _load_sales(warehouse, order_docs, outbox)
    update_settlement(warehouse)


def _process_ledger_batch(warehouse: Warehouse, delivery_records: DataFrame) -> None:
    batch = {"delivery_records": delivery_records}
    layer.merge_batch(warehouse, batch, layer.DELIVERY_TIMES, layer.DELIVERIES)
    update_monthly_ledger(warehouse)


def _process_warehouse_batch(warehouse: Warehouse, *batches: DataFrame) -> None:
    layer.merge_batch(warehouse, dict(zip(LOG_TABLES, batches)), *layer.ALL_STAR_LOADS)
    verify_changes(warehouse)
    run_in_parallel(
        warehouse.spark,
        lambda: update_settlement(warehouse),
        lambda: update_monthly_ledger(warehouse),
    )


# Loads the full star schema and both marts. The partial star flows below need preloaded dimensions.
WAREHOUSE = Flow("warehouse", tuple(LOG_TABLES), _process_warehouse_batch)

EVENTS = Flow("events", ("bonus_outbox",), _append_events)
ORDERS = Flow("orders", ("order_docs",), _upsert_orders)
RESTAURANT_NAMES = Flow("restaurant_names", ("restaurant_docs",), merge_name_history)
SALES = Flow("sales", ("order_docs", "bonus_outbox"), _load_sales)
SETTLEMENT_FLOW = Flow(
    "settlement", ("order_docs", "bonus_outbox"), _process_settlement_batch
)
COURIER_LEDGER_FLOW = Flow(
    "courier_ledger", ("delivery_records",), _process_ledger_batch
)
ORDER_MATCHES_FLOW = Flow("matches", ("order_docs", "delivery_records"), merge_matches)
PAYMENT_WINDOWS_FLOW = Flow("payment_windows", ("bonus_outbox",), merge_payment_windows)

# One small row per account fits in Spark's state store, and duplicates don't affect max aggregates.
ACCOUNTS_FLOW = Flow(
    "accounts", ("bonus_outbox",), _upsert_account_states, prepare=account_states
)
