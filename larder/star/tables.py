"""Table definitions for the star schema.

A column ending in ``_sk`` holds a parent's surrogate ``id``. The natural key is stored alongside
it, so most reports avoid a join. Lineage columns such as ``load_seq`` identify the source row, so
that late-arriving or replayed rows can be compared with the stored row.
"""

from larder.functions.money import MONEY
from larder.storage.table import TableSpec

TIMESTAMP_TYPE = "timestamp_ntz"
DELIVERY_AMOUNT = "decimal(14,6)"

DIM_USERS = TableSpec(
    "star/dim_users",
    {
        "id": "bigint",
        "user_login": "string",
        "user_id": "string",
        "user_name": "string",
        "update_ts": TIMESTAMP_TYPE,
        "load_seq": "bigint",
        "first_load_seq": "bigint",
    },
    key=("user_login",),
    surrogate=True,
)

# An account drops out of the dimension when its login is reassigned to another account. Its orders
# still need a customer, so this table maps each account to the dimension row of its latest login.
USER_ACCOUNTS = TableSpec(
    "star/user_accounts",
    {
        "user_id": "string",
        "user_sk": "bigint",
        "update_ts": TIMESTAMP_TYPE,
        "load_seq": "bigint",
    },
    key=("user_id",),
)

DIM_RESTAURANTS = TableSpec(
    "star/dim_restaurants",
    {
        "id": "bigint",
        "restaurant_id": "string",
        "restaurant_name": "string",
        "active_from": TIMESTAMP_TYPE,
        "active_to": TIMESTAMP_TYPE,
        "opening_load_seq": "bigint",
        "closing_load_seq": "bigint",
    },
    key=("restaurant_id",),
    surrogate=True,
)

DIM_TIMESTAMPS = TableSpec(
    "star/dim_timestamps",
    {
        "id": "bigint",
        "ts": TIMESTAMP_TYPE,
        "year": "smallint",
        "month": "smallint",
        "day": "smallint",
        "time": "string",
        "date": "date",
    },
    key=("ts",),
    surrogate=True,
)

DIM_PRODUCTS = TableSpec(
    "star/dim_products",
    {
        "id": "bigint",
        "product_id": "string",
        "restaurant_id": "string",
        "product_name": "string",
        "product_price": MONEY,
        "active_from": TIMESTAMP_TYPE,
        "active_to": TIMESTAMP_TYPE,
        "restaurant_sk": "bigint",
        "load_seq": "bigint",
        "position": "int",
    },
    key=("product_id",),
    surrogate=True,
)

DIM_COURIERS = TableSpec(
    "star/dim_couriers",
    {"id": "bigint", "courier_id": "string", "courier_name": "string"},
    key=("courier_id",),
    surrogate=True,
)

# ``booked_month`` is the order's month when it was first loaded. Sales are partitioned by it, so
# changing an order's date moves only its dimension row, and none of its fact rows.
DIM_ORDERS = TableSpec(
    "star/dim_orders",
    {
        "id": "bigint",
        "order_key": "string",
        "order_status": "string",
        "restaurant_id": "string",
        "user_id": "string",
        "order_ts": TIMESTAMP_TYPE,
        "restaurant_sk": "bigint",
        "user_sk": "bigint",
        "timestamp_sk": "bigint",
        "update_ts": TIMESTAMP_TYPE,
        "load_seq": "bigint",
        "booked_month": "date",
        "order_day": "date",
        "order_month": "date",
    },
    key=("order_key",),
    partition_by=("order_month",),
    surrogate=True,
)

FCT_DELIVERIES = TableSpec(
    "star/fct_deliveries",
    {
        "id": "bigint",
        "delivery_id": "string",
        "order_id": "string",
        "courier_id": "string",
        "address": "string",
        "delivery_ts": TIMESTAMP_TYPE,
        "rate": "double",
        "order_sum": DELIVERY_AMOUNT,
        "tip_sum": DELIVERY_AMOUNT,
        "courier_sk": "bigint",
        "timestamp_sk": "bigint",
        "load_seq": "bigint",
        "delivery_month": "date",
    },
    key=("delivery_id",),
    partition_by=("delivery_month",),
    surrogate=True,
)

SALE_COLUMNS = {
    "order_key": "string",
    "product_id": "string",
    "count": "int",
    "price": MONEY,
    "total_sum": MONEY,
    "bonus_payment": MONEY,
    "bonus_grant": MONEY,
}

FCT_PRODUCT_SALES = TableSpec(
    "star/fct_product_sales",
    {
        "id": "bigint",
        **SALE_COLUMNS,
        "order_sk": "bigint",
        "product_sk": "bigint",
        "event_id": "bigint",
        "position": "int",
        "booked_month": "date",
    },
    key=("order_sk", "product_sk"),
    partition_by=("booked_month",),
    fixed_partitions=True,
    surrogate=True,
)

# Change logs: before committing, each merge appends the payout groups it affects. The marts read
# the logs incrementally, so a group may appear once per change.
AFFECTED_DAYS = TableSpec(
    "star/touched_days",
    {"restaurant_id": "string", "order_day": "date", "order_month": "date"},
    key=("restaurant_id", "order_day"),
)
AFFECTED_MONTHS = TableSpec(
    "star/touched_months",
    {"courier_id": "string", "delivery_month": "date"},
    key=("courier_id", "delivery_month"),
)

STAR_TABLES = (
    DIM_USERS,
    DIM_RESTAURANTS,
    DIM_TIMESTAMPS,
    DIM_PRODUCTS,
    DIM_COURIERS,
    DIM_ORDERS,
    FCT_DELIVERIES,
    FCT_PRODUCT_SALES,
)

FOREIGN_KEYS = {
    "user_sk": DIM_USERS,
    "restaurant_sk": DIM_RESTAURANTS,
    "timestamp_sk": DIM_TIMESTAMPS,
    "product_sk": DIM_PRODUCTS,
    "courier_sk": DIM_COURIERS,
    "order_sk": DIM_ORDERS,
}
