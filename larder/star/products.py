"""The product dimension: one row per product, taken from its first valid menu entry."""

from pyspark.sql import DataFrame

from larder.decoding.documents import explode_menu_entries
from larder.functions.expressions import first_matching_label
from larder.functions.money import MONEY
from larder.functions.times import OPEN_END_TS, truncate_to_second
from larder.operators.merge import incoming_is_earlier, upsert
from larder.operators.repeats import deduplicate_by_key
from larder.operators.versions import first_per_key
from larder.quality.rules import MENU_ENTRY_RULES
from larder.star.parents import ParentLookup, store_or_defer, build_pending_spec
from larder.star.tables import DIM_PRODUCTS, DIM_RESTAURANTS, TIMESTAMP_TYPE
from larder.storage.warehouse import Warehouse

ENTRY_ORDER = ("load_seq", "position")

_PARENTS = (ParentLookup("restaurant", DIM_RESTAURANTS, "restaurant_id"),)

PENDING_PRODUCTS = build_pending_spec(
    DIM_PRODUCTS,
    {
        "load_seq": "bigint",
        "position": "int",
        "restaurant_id": "string",
        "product_id": "string",
        "product_name": "string",
        "price": MONEY,
        "update_ts": TIMESTAMP_TYPE,
    },
    *ENTRY_ORDER,
)


def checked_entries(restaurant_docs: DataFrame) -> DataFrame:
    """Return menu entries, with any validation error in ``problem``."""
    problem_expr = first_matching_label(MENU_ENTRY_RULES)
    return explode_menu_entries(restaurant_docs).selectExpr(
        "*", f"{problem_expr} AS problem"
    )


def deduplicate_menu_entries(entries: DataFrame) -> DataFrame:
    """Return the first entry per restaurant and product.

    Most menu entries are duplicates, so this runs before any joins.
    """
    return first_per_key(entries, ["restaurant_id", "product_id"], ENTRY_ORDER)


def _get_first_entry_per_product(entries: DataFrame) -> DataFrame:
    return first_per_key(entries, ["product_id"], ENTRY_ORDER)


def _store_products(warehouse: Warehouse, entries: DataFrame) -> None:
    products = deduplicate_by_key(
        entries, ["product_id"], _get_first_entry_per_product
    ).selectExpr(
        "*",
        "price AS product_price",
        f"{truncate_to_second('update_ts')} AS active_from",
        f"{OPEN_END_TS} AS active_to",
    )
    upsert(
        warehouse.table(DIM_PRODUCTS), products, when=incoming_is_earlier(*ENTRY_ORDER)
    )


def merge_products(warehouse: Warehouse, entries: DataFrame) -> None:
    """Insert new products, deferring valid entries until their restaurant is loaded with a name.

    Later entries never update a product. Only an earlier entry that was deferred overwrites it,
    keeping the same surrogate key, so the result doesn't depend on batch boundaries.
    """
    store_or_defer(
        warehouse,
        deduplicate_menu_entries(entries),
        PENDING_PRODUCTS,
        _PARENTS,
        _store_products,
    )
