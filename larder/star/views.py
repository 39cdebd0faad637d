"""Star schema views for marts and reports, read from a warehouse or derived from source tables."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession

from larder.decoding.documents import CLOSED
from larder.functions.expressions import alias_expressions
from larder.functions.times import seconds_between
from larder.operators.joins import lookup
from larder.operators.versions import first_per_key
from larder.sources.catalog import Sources
from larder.staging.landing import is_warehouse
from larder.star import tables
from larder.star.couriers import checked_couriers, get_first_seen_names
from larder.star.deliveries import checked_deliveries, get_first_delivery_records
from larder.star.orders import finished_versions, latest_versions
from larder.star.products import ENTRY_ORDER, checked_entries, deduplicate_menu_entries
from larder.star.restaurants import get_first_versions, restaurant_versions
from larder.star.sales import (
    ResolvedLines,
    checked_payments,
    extract_sale_lines,
    standing_sales,
)
from larder.star.users import get_latest_login_owners, user_versions
from larder.storage.warehouse import LoadedWarehouse, Warehouse

IS_CLOSED = f"order_status = '{CLOSED}'"

_AMOUNT_COLUMNS = ("total_sum", "bonus_payment", "bonus_grant")
_ORDER_COLUMNS = ("order_key", "order_status", "restaurant_id", "user_id", "order_ts")


def with_sales_totals(orders: DataFrame, sales: DataFrame, join_key: str) -> DataFrame:
    """Add each order's sales totals, null if it has no sales. Sales are summed before the join."""
    totals = sales.groupBy(join_key).agg(
        *alias_expressions(**{name: f"sum({name})" for name in _AMOUNT_COLUMNS})
    )
    return orders.join(totals, join_key, "left")


class Star(ABC):
    """Read interface to dimensions and facts, identified by their natural keys."""

    _order_link: str

    @abstractmethod
    def users(self) -> DataFrame:
        """Return ``user_id``, ``user_name`` and ``first_load_seq`` for each ``user_login``."""

    @abstractmethod
    def restaurants(self) -> DataFrame:
        """Return ``restaurant_name`` for each ``restaurant_id``."""

    @abstractmethod
    def products(self) -> DataFrame:
        """Return ``product_name`` for each ``product_id``."""

    @abstractmethod
    def couriers(self) -> DataFrame:
        """Return ``courier_name`` for each ``courier_id``."""

    @abstractmethod
    def orders(self) -> DataFrame:
        """Return one row per ``order_key``.

        Includes ``order_status``, ``restaurant_id``, ``user_id`` and ``order_ts``.
        """

    @abstractmethod
    def deliveries(self) -> DataFrame:
        """Return the order, courier, time, month, rating and amounts for each ``delivery_id``."""

    @abstractmethod
    def _sales(self) -> DataFrame:
        """Return one line per order and product. Only lines that match ``orders`` are facts."""

    def closed_orders(self) -> DataFrame:
        """Return closed (fulfilled) orders."""
        return self.orders().where(IS_CLOSED)

    def order_totals(self) -> DataFrame:
        """Return orders with their summed ``total_sum``, ``bonus_payment`` and ``bonus_grant``."""
        return with_sales_totals(self.orders(), self._sales(), self._order_link)

    def order_lines(self) -> DataFrame:
        """Return sales facts joined to their orders."""
        return lookup(self._sales(), self.orders(), [self._order_link], "inner")

    def delivered_orders(self) -> DataFrame:
        """Left join deliveries to orders, adding ``seconds_taken`` from order to delivery."""
        orders = self.orders().selectExpr(
            "order_key AS order_id", "restaurant_id", "order_status", "order_ts"
        )
        return lookup(self.deliveries(), orders, ["order_id"]).selectExpr(
            "*", f"{seconds_between('order_ts', 'delivery_ts')} AS seconds_taken"
        )


class StoredStar(Star):
    """A star schema backed by the tables of a loaded warehouse."""

    _order_link = "order_sk"

    def __init__(self, warehouse: Warehouse):
        self._read = warehouse.read

    def users(self) -> DataFrame:
        return self._read(tables.DIM_USERS)

    def restaurants(self) -> DataFrame:
        return self._read(tables.DIM_RESTAURANTS).select(
            "restaurant_id", "restaurant_name"
        )

    def products(self) -> DataFrame:
        return self._read(tables.DIM_PRODUCTS).select("product_id", "product_name")

    def couriers(self) -> DataFrame:
        return self._read(tables.DIM_COURIERS).select("courier_id", "courier_name")

    def orders(self) -> DataFrame:
        return self._read(tables.DIM_ORDERS).selectExpr(
            "id AS order_sk", *_ORDER_COLUMNS
        )

    def deliveries(self) -> DataFrame:
        return self._read(tables.FCT_DELIVERIES)

    def _sales(self) -> DataFrame:
        sales = self._read(tables.FCT_PRODUCT_SALES)
        return sales.selectExpr(
            "order_sk", "product_id", "count", "price", *_AMOUNT_COLUMNS
        )


class DerivedStar(Star):
    """A star schema computed from the sources, matching a full load but without surrogate keys."""

    _order_link = "order_key"

    def __init__(self, sources: Sources):
        self._read = sources.read

    def _user_versions(self) -> DataFrame:
        return user_versions(self._read("user_docs")).where("problem IS NULL")

    def _restaurant_versions(self) -> DataFrame:
        return restaurant_versions(self._read("restaurant_docs")).where(
            "problem IS NULL"
        )

    def _menu_entries(self) -> DataFrame:
        return checked_entries(self._read("restaurant_docs")).where("problem IS NULL")

    @staticmethod
    def _known(df: DataFrame, parent_df: DataFrame, key: str) -> DataFrame:
        return lookup(df, parent_df.select(key).distinct(), [key], "left_semi")

    def users(self) -> DataFrame:
        return get_latest_login_owners(self._user_versions())

    def restaurants(self) -> DataFrame:
        names = self._restaurant_versions().select(
            "restaurant_id", "restaurant_name", "load_seq"
        )
        return get_first_versions(names).drop("load_seq")

    def products(self) -> DataFrame:
        entries = deduplicate_menu_entries(
            self._menu_entries().drop("price", "update_ts", "problem")
        )
        entries = self._known(entries, self._restaurant_versions(), "restaurant_id")
        first_entries = first_per_key(
            entries.drop("restaurant_id"), ["product_id"], ENTRY_ORDER
        )
        return first_entries.select("product_id", "product_name")

    def couriers(self) -> DataFrame:
        return get_first_seen_names(
            checked_couriers(self._read("courier_records")).where("problem IS NULL")
        )

    def orders(self) -> DataFrame:
        versions = finished_versions(self._read("order_docs")).where("problem IS NULL")
        versions = self._known(versions, self._restaurant_versions(), "restaurant_id")
        versions = self._known(versions, self._user_versions(), "user_id")
        return latest_versions(versions.drop("problem")).selectExpr(*_ORDER_COLUMNS)

    def deliveries(self) -> DataFrame:
        valid_df = checked_deliveries(self._read("delivery_records")).where(
            "problem IS NULL"
        )
        projected_df = valid_df.drop("address", "sent", "problem")
        # Filtering on the name prevents column pruning, so a later join for names reuses this decoding.
        couriers = self.couriers().where("courier_name IS NOT NULL")
        return get_first_delivery_records(
            lookup(projected_df, couriers, ["courier_id"], "left_semi")
        )

    def _sales(self) -> DataFrame:
        entries = self._menu_entries().select("restaurant_id", "product_id").distinct()
        entries = self._known(entries, self._restaurant_versions(), "restaurant_id")
        products = entries.selectExpr("product_id", "true AS is_known").distinct()
        payments = checked_payments(self._read("bonus_outbox")).where("problem IS NULL")
        lines = lookup(
            extract_sale_lines(payments), products, ["product_id"]
        ).selectExpr(
            "* EXCEPT (is_known)", "if(is_known, NULL, 'product') AS missing_parent"
        )
        return standing_sales(ResolvedLines.store(lines).accepted)


def open_star(spark: SparkSession, path: str) -> Star:
    """Return the stored star schema if ``path`` is a warehouse, else derive it from the sources."""
    if is_warehouse(spark, path):
        return StoredStar(LoadedWarehouse(spark, path))
    return DerivedStar(Sources.from_folder(spark, path))
