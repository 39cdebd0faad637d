"""Flatten the order system's nested documents."""

from pyspark.sql import DataFrame

from larder.functions.expressions import all_matching_labels

CLOSED = "CLOSED"
CANCELLED = "CANCELLED"
IS_FINISHED = f"final_status IN ('{CLOSED}', '{CANCELLED}')"

# Valid range for menu prices (inclusive).
PRICE_IN_RANGE = "price BETWEEN 0 AND 999000000.99"

ORDER_FIELDS = ("order_date", "final_status", "restaurant_id", "user_id")


def flatten_orders(order_docs: DataFrame) -> DataFrame:
    """Flatten order versions, extracting restaurant and user ids. A null struct gives a null id."""
    return order_docs.selectExpr(
        "load_seq",
        "_id AS order_key",
        "order_date",
        "final_status",
        "restaurant.id AS restaurant_id",
        "order_user.id AS user_id",
        "update_ts",
    )


def with_missing_fields(orders: DataFrame) -> DataFrame:
    """Add ``missing``, a comma-separated list of a flattened order's null required fields."""
    missing_fields = all_matching_labels(
        {name: f"{name} IS NULL" for name in ORDER_FIELDS}
    )
    return orders.selectExpr("*", f"array_join({missing_fields}, ',') AS missing")


def explode_menu_entries(
    restaurant_docs: DataFrame, *passthrough_columns: str
) -> DataFrame:
    """Return one row per menu entry, with its 1-based ``position`` and ``passthrough_columns``."""
    version_columns = ("load_seq", "update_ts", *passthrough_columns)
    return restaurant_docs.selectExpr(
        "_id", *version_columns, "posexplode(menu) AS (index, entry)"
    ).selectExpr(
        "_id AS restaurant_id",
        *version_columns,
        "index + 1 AS position",
        "entry._id AS product_id",
        "entry.name AS product_name",
        "entry.price AS price",
    )
