"""Restaurant name history, current price lists and product price history."""

from pyspark.sql import DataFrame

from larder.decoding.documents import PRICE_IN_RANGE, explode_menu_entries
from larder.functions.expressions import alias_expressions
from larder.functions.money import MONEY
from larder.functions.times import OPEN_END_TS
from larder.operators.intervals import diff_snapshots, build_validity_intervals
from larder.operators.joins import lookup
from larder.operators.merge import incoming_is_later, restate, upsert, within
from larder.operators.ordered import lead_value, order_within_key
from larder.operators.versions import last_per_key
from larder.storage.table import Table, TableSpec
from larder.storage.warehouse import Warehouse

_VALIDITY_COLUMNS = {"active_from": "timestamp_ntz", "active_to": "timestamp_ntz"}

# Keep versions with an unchanged name too: a late-arriving rename can make one of them the start
# of a new interval.
NAME_VERSIONS = TableSpec(
    "history/restaurant_name_versions",
    {
        "restaurant_id": "string",
        "update_ts": "timestamp_ntz",
        "load_seq": "bigint",
        "restaurant_name": "string",
    },
    key=("restaurant_id", "update_ts"),
)

NAME_HISTORY = TableSpec(
    "history/restaurant_names",
    {
        "restaurant_id": "string",
        "version": "int",
        "restaurant_name": "string",
        **_VALIDITY_COLUMNS,
        "is_current": "boolean",
    },
    key=("restaurant_id", "version"),
)

PRICE_LIST = TableSpec(
    "history/price_list",
    {
        "restaurant_id": "string",
        "product_id": "string",
        "product_name": "string",
        "price": MONEY,
        "update_ts": "timestamp_ntz",
        "load_seq": "bigint",
    },
    key=("restaurant_id", "product_id"),
)

PRICE_HISTORY = TableSpec(
    "history/product_prices",
    {
        "restaurant_id": "string",
        "product_id": "string",
        **_VALIDITY_COLUMNS,
        "price": MONEY,
    },
    key=("restaurant_id", "product_id", "active_from"),
)


def merge_name_history(warehouse: Warehouse, restaurant_docs: DataFrame) -> None:
    """Upsert name versions, however late, and rebuild intervals for affected restaurants only."""
    versions = warehouse.table(NAME_VERSIONS)
    batch = restaurant_docs.where("name IS NOT NULL").selectExpr(
        "_id AS restaurant_id", "update_ts", "load_seq", "name AS restaurant_name"
    )
    upsert(
        versions,
        last_per_key(batch, NAME_VERSIONS.key, ["load_seq"]),
        when=incoming_is_later("load_seq"),
    )
    affected_scope = within(batch.select("restaurant_id").distinct())
    affected_versions = affected_scope(versions)
    intervals = build_validity_intervals(
        affected_versions, ["restaurant_id"], "update_ts", ["restaurant_name"]
    )
    restate(warehouse.table(NAME_HISTORY), intervals, affected_scope)


def merge_price_list(price_list: Table, restaurant_docs: DataFrame) -> None:
    """Upsert menu entries, keeping each product's original name and last written price."""
    menu_entries = explode_menu_entries(restaurant_docs).where("product_id IS NOT NULL")
    products = menu_entries.groupBy(*PRICE_LIST.key).agg(
        *alias_expressions(
            product_name="min_by(product_name, struct(load_seq, position))",
            last="max(struct(load_seq, position, price, update_ts))",
        )
    )
    updates = products.selectExpr("*", "last.*")
    upsert(
        price_list, updates, when=incoming_is_later("load_seq"), keep=["product_name"]
    )


def build_price_intervals(restaurant_docs: DataFrame) -> DataFrame:
    """Return one row per restaurant, product and continuous interval on the menu at one price."""
    docs_with_menu = restaurant_docs.where("menu IS NOT NULL")
    menu_versions = docs_with_menu.groupBy("_id", "update_ts").agg(
        *alias_expressions(load_seq="max(load_seq)")
    )
    timeline = order_within_key(menu_versions, ["_id"], ["update_ts"]).annotate(
        next_at=lead_value("update_ts")
    )
    menus = lookup(
        docs_with_menu,
        timeline.rows.select("load_seq", "next_at"),
        ["load_seq"],
        "inner",
    )
    valid_entries = explode_menu_entries(menus, "next_at").where(
        f"product_id IS NOT NULL AND {PRICE_IN_RANGE}"
    )
    key_columns = ["restaurant_id", "product_id"]
    changes = diff_snapshots(
        valid_entries.withColumnRenamed("update_ts", "taken_at"),
        key_columns,
        "price",
        "-position",
    )
    intervals = order_within_key(
        changes.drop("old_value"), key_columns, ["changed_at"]
    ).annotate(until=lead_value("changed_at"))
    return intervals.rows.where("new_value IS NOT NULL").selectExpr(
        *key_columns,
        "changed_at AS active_from",
        f"coalesce(until, {OPEN_END_TS}) AS active_to",
        "new_value AS price",
    )
