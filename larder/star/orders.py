"""The order dimension: the latest loadable version of each finished order."""

from pyspark.sql import DataFrame

from larder.decoding.documents import IS_FINISHED, flatten_orders
from larder.functions.expressions import first_matching_label
from larder.functions.times import truncate_to_second, truncate_to_month
from larder.operators.merge import incoming_is_later, upsert
from larder.operators.repeats import deduplicate_by_key
from larder.operators.versions import last_per_key
from larder.quality.rules import ORDER_RULES
from larder.star.parents import ParentLookup, store_or_defer, build_pending_spec
from larder.star.tables import (
    DIM_ORDERS,
    DIM_RESTAURANTS,
    DIM_TIMESTAMPS,
    TIMESTAMP_TYPE,
    AFFECTED_DAYS,
    USER_ACCOUNTS,
)
from larder.storage.warehouse import Warehouse

_VERSION_ORDER = ("update_ts", "load_seq")

ORDER_PARENTS = (
    ParentLookup("restaurant", DIM_RESTAURANTS, "restaurant_id"),
    ParentLookup("user", USER_ACCOUNTS, "user_id", id_column="user_sk"),
    ParentLookup("timestamp", DIM_TIMESTAMPS, "order_ts"),
)

PENDING_ORDERS = build_pending_spec(
    DIM_ORDERS,
    {
        "load_seq": "bigint",
        "order_key": "string",
        "order_status": "string",
        "restaurant_id": "string",
        "user_id": "string",
        "order_ts": TIMESTAMP_TYPE,
        "update_ts": TIMESTAMP_TYPE,
    },
    "load_seq",
)


def finished_versions(order_docs: DataFrame) -> DataFrame:
    """Return closed and cancelled order versions, with any validation error in ``problem``."""
    return (
        flatten_orders(order_docs)
        .where(IS_FINISHED)
        .selectExpr(
            "order_key",
            "final_status AS order_status",
            "restaurant_id",
            "user_id",
            f"{truncate_to_second('order_date')} AS order_ts",
            *_VERSION_ORDER,
            f"{first_matching_label(ORDER_RULES)} AS problem",
        )
    )


def latest_versions(versions: DataFrame) -> DataFrame:
    """Return the latest version of each order by ``update_ts``, breaking ties by ``load_seq``."""
    return last_per_key(versions, ["order_key"], _VERSION_ORDER)


def store_orders(warehouse: Warehouse, resolved_df: DataFrame) -> None:
    """Upsert order versions with resolved parents. An older version never overwrites a newer one."""
    orders = deduplicate_by_key(resolved_df, ["order_key"], latest_versions).selectExpr(
        "*",
        "CAST(order_ts AS date) AS order_day",
        f"{truncate_to_month('order_ts')} AS order_month",
        f"{truncate_to_month('order_ts')} AS booked_month",
    )
    table = warehouse.table(DIM_ORDERS)
    affected_days_table = warehouse.table(AFFECTED_DAYS)
    upsert(
        table,
        orders,
        when=incoming_is_later(*_VERSION_ORDER),
        keep=["booked_month"],
        touched=affected_days_table,
    )


def merge_orders(warehouse: Warehouse, versions: DataFrame) -> None:
    """Merge valid versions, deferring those with a missing parent without blocking the rest."""
    store_or_defer(warehouse, versions, PENDING_ORDERS, ORDER_PARENTS, store_orders)
