"""Test late-arriving parent rows, strict loads and key constraints."""

import pytest

from larder.operators.constraints import ConstraintError
from larder.plans.upkeep import summarize_rejected_and_pending
from larder.star import layer, tables
from larder.star.integrity import verify_changes
from larder.star.layer import load_star
from larder.star.orders import ORDER_PARENTS, PENDING_ORDERS
from larder.star.parents import with_woken
from larder.star.strict import (
    build_blocker_spec,
    get_strict_cursor_key,
    load_order_prefix,
    load_payment_prefix,
)
from larder.storage.cursors import LAST_ID
from tests.made_up import (
    courier,
    delivery,
    event,
    line,
    order,
    make_payment,
    restaurant,
    user,
)
from tests.support import assert_rows_equal, to_multiset, make_sources

NOON = "2022-10-01 12:00:00"


def test_pending_rows_are_merged_once_parents_arrive(spark, warehouse):
    source_rows = {
        "user_docs": [user(1, "u1")],
        "restaurant_docs": [
            restaurant(1, "r2", None, ["p1", "p2"]),
            restaurant(2, "r1", "A", ["p1"]),
        ],
        "order_docs": [
            order(1, "o1", NOON),
            order(2, "o2", NOON, user_id="u2"),
            order(3, "o3", None),
        ],
        "bonus_outbox": [
            make_payment(1, "o1", line("p1", 1), line("p2", 2)),
            make_payment(2, "o1", line("p1", 3)),
            make_payment(3, "o2", line("p1", 4)),
            # Intentionally truncated JSON payload.
            event(4, "bonus_transaction", '{"user_id": 1, "order'),
        ],
        "courier_records": [courier(1, "c1")],
        "delivery_records": [
            delivery(1, "d1", NOON, "c2"),
            delivery(2, "d1", NOON, "c1"),
        ],
    }
    load_star(warehouse, make_sources(spark, **source_rows))
    assert set(
        to_multiset(
            summarize_rejected_and_pending(warehouse),
            "table_name",
            "reason",
            "row_count",
        )
    ) == {
        ("dim_restaurants_rejects", "name_null", 1),
        ("dim_orders_rejects", "date_null", 1),
        ("fct_product_sales_rejects", "not_an_object", 1),
        ("dim_products_waiting", "restaurant", 2),
        ("dim_orders_waiting", "user", 1),
        ("fct_deliveries_waiting", "courier", 1),
        ("fct_product_sales_waiting", "order", 1),
        ("fct_product_sales_waiting", "product", 1),
    }
    ids_per_table = [
        to_multiset(warehouse.read(spec), "id", *spec.key)
        for spec in tables.STAR_TABLES
    ]

    source_rows["user_docs"].append(user(2, "u2"))
    source_rows["restaurant_docs"].append(restaurant(3, "r2", "B"))
    source_rows["courier_records"].append(courier(2, "c2"))
    load_star(warehouse, make_sources(spark, **source_rows))
    verify_changes(warehouse)

    assert (
        summarize_rejected_and_pending(warehouse).where("state = 'waiting'").isEmpty()
    )
    sales_df = warehouse.read(tables.FCT_PRODUCT_SALES).select(
        "order_key", "product_id", "total_sum"
    )
    assert_rows_equal(sales_df, [("o1", "p1", 3), ("o1", "p2", 2), ("o2", "p1", 4)])
    assert_rows_equal(
        warehouse.read(tables.DIM_PRODUCTS).select("restaurant_id"), [("r2",), ("r2",)]
    )
    assert_rows_equal(
        warehouse.read(tables.FCT_DELIVERIES).select("courier_id"), [("c2",)]
    )
    for spec, ids_before in zip(tables.STAR_TABLES, ids_per_table):
        assert ids_before <= to_multiset(warehouse.read(spec), "id", *spec.key)


def test_only_rows_whose_parent_arrived_are_retried_even_after_crash(
    spark, warehouse, as_if_large
):
    source_rows = {
        "restaurant_docs": [restaurant(1, "r1")],
        "order_docs": [order(1, "o1", NOON), order(2, "o2", NOON, user_id="u2")],
    }
    load_star(
        warehouse,
        make_sources(spark, **source_rows),
        [*layer.ORDERS.after, layer.ORDERS],
    )
    updated_sources = make_sources(spark, **source_rows, user_docs=[user(1, "u2")])
    load_star(warehouse, updated_sources, [layer.USERS])

    pending_table = warehouse.table(PENDING_ORDERS)
    retry_context = with_woken(
        warehouse, pending_table.read().limit(0), pending_table, ORDER_PARENTS
    )
    with pytest.raises(OSError, match="stopped"), retry_context as retry_df:
        assert_rows_equal(retry_df.select("order_key"), [("o2",)])
        raise OSError("stopped")

    load_star(warehouse, updated_sources, [layer.ORDERS])
    assert_rows_equal(warehouse.read(tables.DIM_ORDERS).select("order_key"), [("o2",)])
    assert_rows_equal(
        pending_table.read().select("order_key", "missing_parent"), [("o1", "user")]
    )


def test_strict_loads_stop_at_missing_parent_and_resume_from_blocking_row(
    spark, warehouse
):
    source_rows = {
        "user_docs": [user(1, "u1")],
        "restaurant_docs": [restaurant(1, "r1", products=["p1"])],
        "order_docs": [
            order(1, "o1", NOON),
            order(2, "o2", NOON, user_id="u2"),
            order(3, "o3", NOON),
        ],
        "bonus_outbox": [
            make_payment(1, "o1", line("p1", 1)),
            make_payment(2, "o2"),
            make_payment(3, "o1", line("p1", 2)),
        ],
    }

    def run_strict_loads():
        sources = make_sources(spark, **source_rows)
        load_star(warehouse, sources, [*layer.ORDERS.after, layer.PRODUCTS])
        orders_df = load_order_prefix(warehouse, sources.read("order_docs"))
        sales_df = load_payment_prefix(warehouse, sources.read("bonus_outbox"))
        assert to_multiset(orders_df, "load_seq", "state") == to_multiset(
            sales_df, "event_id", "state"
        )
        return sorted(to_multiset(orders_df, "load_seq", "state"))

    assert run_strict_loads() == [(1, "loaded"), (2, "blocking"), (3, "waiting")]
    assert run_strict_loads() == [(2, "blocking"), (3, "waiting")]
    assert warehouse.cursors.get(get_strict_cursor_key(tables.DIM_ORDERS)) == {
        LAST_ID: 1
    }
    assert_rows_equal(
        warehouse.read(build_blocker_spec(tables.DIM_ORDERS)), [(2, "o2", "user")]
    )
    assert_rows_equal(
        warehouse.read(build_blocker_spec(tables.FCT_PRODUCT_SALES)),
        [(2, "o2", "order")],
    )
    assert_rows_equal(warehouse.read(tables.DIM_ORDERS).select("order_key"), [("o1",)])
    assert_rows_equal(
        warehouse.read(tables.FCT_PRODUCT_SALES).select("total_sum"), [(1,)]
    )

    source_rows["user_docs"].append(user(2, "u2"))
    assert run_strict_loads() == [(2, "loaded"), (3, "loaded")]
    assert warehouse.read(build_blocker_spec(tables.DIM_ORDERS)).isEmpty()
    assert_rows_equal(
        warehouse.read(tables.FCT_PRODUCT_SALES).select("total_sum"), [(2,)]
    )


def test_strict_load_reports_blocking_row_after_non_strict_load(spark, warehouse):
    sources = make_sources(spark, order_docs=[order(1, "o1", NOON)])
    load_star(warehouse, sources, [layer.ORDERS])
    queue_df = load_order_prefix(warehouse, sources.read("order_docs"))
    assert_rows_equal(queue_df.select("load_seq", "state"), [(1, "blocking")])


@pytest.mark.parametrize("size", ["small", "large"])
def test_new_rows_violating_key_constraints_fail_the_run(
    request, spark, warehouse, size
):
    sources = make_sources(
        spark, restaurant_docs=[restaurant(1, "r1", products=["p1"])]
    )
    load_star(warehouse, sources, [layer.RESTAURANTS, layer.PRODUCTS])
    verify_changes(warehouse)
    if size == "large":
        request.getfixturevalue("as_if_large")
    products_table = warehouse.table(tables.DIM_PRODUCTS)
    existing_df = products_table.read()
    invalid_keys_expr = (
        "stack(3, id, 'p2', restaurant_sk, 7777L, 'p1', restaurant_sk, 8888L, 'p3', 9999L)"
        " AS (id, product_id, restaurant_sk)"
    )
    products_table.append(
        existing_df.selectExpr(
            "* EXCEPT (id, product_id, restaurant_sk)", invalid_keys_expr
        )
    )
    with pytest.raises(ConstraintError) as exc_info:
        verify_changes(warehouse)
    assert str(exc_info.value).count("table_name") == 3
    exc_info.match(
        f"'dim_products', 'id': {existing_df.first().id}, 'key': None, 'holders': 2"
    )
    exc_info.match("'dim_products', 'id': None, 'key': 'p1', 'holders': 2")
    exc_info.match("'dim_restaurants', 'id': 9999, 'key': None, 'holders': 0")
