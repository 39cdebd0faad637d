"""Load the star schema in dependency order, from saved cursors or from micro-batches."""

from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import Future
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from larder.session import concurrently, run_in_parallel
from larder.sources.catalog import Sources, get_sequence_column
from larder.star import tables
from larder.star.couriers import checked_couriers, merge_couriers
from larder.star.deliveries import checked_deliveries, merge_deliveries
from larder.star.orders import finished_versions, merge_orders
from larder.star.products import checked_entries, merge_products
from larder.star.restaurants import merge_restaurants, restaurant_versions
from larder.star.sales import checked_payments, merge_sales
from larder.star.timestamps import delivery_times, merge_times, order_times
from larder.star.users import merge_users, user_versions
from larder.storage.scratch import materialize, scratch_scope
from larder.storage.warehouse import Warehouse


@dataclass(frozen=True)
class Load:
    """A load step that validates one source and merges it into one table.

    Attributes:
        name: Identifies the load's cursor and its rejected rows.
        check: Casts source rows and flags invalid ones in the ``problem`` column.
        merge: Merges valid rows into the target table.
        after: Upstream loads that must finish first; their progress may unblock pending rows.
        row_id: The columns that identify a rejected row.
        decodes: Whether validation parses JSON, which costs more than materializing the result.
    """

    name: str
    source: str
    check: Callable[[DataFrame], DataFrame]
    merge: Callable[[Warehouse, DataFrame], None]
    after: tuple["Load", ...] = ()
    row_id: tuple[str, ...] = ("load_seq",)
    decodes: bool = False

    @scratch_scope()
    def apply(
        self,
        warehouse: Warehouse,
        source_df: DataFrame,
        upstream_futures: Sequence[Future],
    ) -> None:
        """Reject invalid rows, and merge valid ones after ``upstream_futures`` complete.

        An increment is validated once and materialized, because lookups against large tables
        read it repeatedly.
        """
        validated_df = self.check(source_df)
        if self.decodes or warehouse.cursors.get(self.name):
            validated_df = materialize(validated_df)

        def merge_valid_rows() -> None:
            _wait_for_loads(upstream_futures)
            self.merge(warehouse, validated_df.where("problem IS NULL").drop("problem"))

        reject_invalid_rows = partial(
            warehouse.reject, self.name, validated_df, *self.row_id
        )
        run_in_parallel(warehouse.spark, merge_valid_rows, reject_invalid_rows)

    def catch_up(
        self,
        warehouse: Warehouse,
        source_df: DataFrame,
        upstream_futures: Sequence[Future],
    ) -> None:
        """Load the rows past the cursor, then commit it.

        Nothing is written if there are no new rows and no upstream cursor has changed.
        """
        cursors = warehouse.cursors
        increment = cursors.increment(
            self.name, source_df, get_sequence_column(self.source)
        )

        def wait_for_parent_cursors() -> dict:
            _wait_for_loads(upstream_futures)
            return {parent.name: cursors.get(parent.name) for parent in self.after}

        if not increment.is_empty or wait_for_parent_cursors() != cursors.get(
            self.name
        ).get("parents", {}):
            self.apply(warehouse, increment.rows, upstream_futures)
            increment.commit(parents=wait_for_parent_cursors())


def _wait_for_loads(futures: Sequence[Future]) -> None:
    for future in futures:
        future.result()


USERS = Load(tables.DIM_USERS.name, "user_docs", user_versions, merge_users)
COURIERS = Load(
    tables.DIM_COURIERS.name,
    "courier_records",
    checked_couriers,
    merge_couriers,
    decodes=True,
)
RESTAURANTS = Load(
    tables.DIM_RESTAURANTS.name,
    "restaurant_docs",
    restaurant_versions,
    merge_restaurants,
)
ORDER_TIMES = Load(
    f"{tables.DIM_TIMESTAMPS.name}_of_orders", "order_docs", order_times, merge_times
)
DELIVERY_TIMES = Load(
    f"{tables.DIM_TIMESTAMPS.name}_of_deliveries",
    "delivery_records",
    delivery_times,
    merge_times,
    # Both loads write to the timestamp dimension, which doesn't support concurrent writers.
    after=(ORDER_TIMES,),
)
PRODUCTS = Load(
    tables.DIM_PRODUCTS.name,
    "restaurant_docs",
    checked_entries,
    merge_products,
    after=(RESTAURANTS,),
    row_id=("load_seq", "position"),
)
ORDERS = Load(
    tables.DIM_ORDERS.name,
    "order_docs",
    finished_versions,
    merge_orders,
    after=(USERS, RESTAURANTS, ORDER_TIMES),
)
DELIVERIES = Load(
    tables.FCT_DELIVERIES.name,
    "delivery_records",
    checked_deliveries,
    merge_deliveries,
    after=(COURIERS, DELIVERY_TIMES),
)
SALES = Load(
    tables.FCT_PRODUCT_SALES.name,
    "bonus_outbox",
    checked_payments,
    merge_sales,
    after=(ORDERS, PRODUCTS),
    row_id=("event_id",),
    decodes=True,
)

SALES_DEPENDENCIES = (*ORDERS.after, ORDERS, PRODUCTS)
ALL_STAR_LOADS = (*SALES_DEPENDENCIES, SALES, *DELIVERIES.after, DELIVERIES)


def _run_in_dependency_order(
    warehouse: Warehouse,
    loads: Sequence[Load],
    run_load: Callable[..., None],
    read_source: Callable[[str], DataFrame],
) -> None:
    futures: dict[Load, Future] = {}
    with concurrently(warehouse.spark) as submit:
        for load in loads:
            upstream_futures = [
                futures[parent] for parent in load.after if parent in loads
            ]
            futures[load] = submit(
                partial(
                    run_load,
                    load,
                    warehouse,
                    read_source(load.source),
                    upstream_futures,
                )
            )


def load_star(
    warehouse: Warehouse, sources: Sources, loads: Sequence[Load] = ALL_STAR_LOADS
) -> None:
    """Incrementally load the star schema from the sources. ``loads`` must list parents first."""
    _run_in_dependency_order(warehouse, loads, Load.catch_up, sources.read)


def merge_batch(
    warehouse: Warehouse, batch: Mapping[str, DataFrame], *loads: Load
) -> None:
    """Merge a micro-batch keyed by source name, in any arrival order, without advancing cursors."""
    _run_in_dependency_order(warehouse, loads, Load.apply, batch.__getitem__)
