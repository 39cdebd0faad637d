"""Test streaming with out-of-order rows, one source ahead of the others and a replayed batch."""

from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException

from larder.history.orders import CURRENT_ORDERS
from larder.history.restaurants import NAME_HISTORY
from larder.marts.ledger import MONTHLY_LEDGER
from larder.marts.settlement import SETTLEMENT
from larder.sources.catalog import Sources, get_sequence_column
from larder.star.layer import COURIERS, PRODUCTS, RESTAURANTS, USERS, load_star
from larder.star.tables import FCT_PRODUCT_SALES
from larder.storage import table
from larder.storage.warehouse import Warehouse
from larder.streaming import flows
from larder.streaming.flow import deliver
from larder.streaming.matching import ORDER_MATCHES
from larder.streaming.windows import PAYMENT_WINDOWS
from tests.made_up import line, order, make_payment, restaurant, user
from tests.support import (
    assert_matches_arrow,
    assert_rows_equal,
    run_reference_query,
    make_source_df,
)

CASES = {
    "stream_settlement": (
        flows.SETTLEMENT_FLOW,
        SETTLEMENT.table,
        [USERS, RESTAURANTS, PRODUCTS],
    ),
    "stream_product_sales": (
        flows.SALES,
        FCT_PRODUCT_SALES,
        [USERS, RESTAURANTS, PRODUCTS],
    ),
    "stream_courier_ledger": (
        flows.COURIER_LEDGER_FLOW,
        MONTHLY_LEDGER.table,
        [COURIERS],
    ),
    "stream_append_events": (flows.EVENTS, flows.STREAMED_EVENTS, []),
    "stream_upsert_orders": (flows.ORDERS, CURRENT_ORDERS, []),
    "stream_restaurants_history": (flows.RESTAURANT_NAMES, NAME_HISTORY, []),
    "stream_order_delivery_match": (flows.ORDER_MATCHES_FLOW, ORDER_MATCHES, []),
    "stream_bonus_balances": (flows.ACCOUNTS_FLOW, flows.ACCOUNT_STATES, []),
    "stream_payment_windows": (flows.PAYMENT_WINDOWS_FLOW, PAYMENT_WINDOWS, []),
}


def stream_in_disorder(spark, sources, flow, spec, dimensions):
    def merge_then_crash(*args):
        flow.merge(*args)
        raise OSError("stopped before progress was saved")

    warehouse = Warehouse(spark)
    input_dir = f"{warehouse.root}/inbox"
    load_star(warehouse, sources, dimensions)
    for step, buckets in enumerate(("(0)", "(1)", "(0, 2)")):
        for source in flow.sources if step else flow.sources[-1:]:
            bucket_filter = (
                f"pmod(xxhash64({get_sequence_column(source)}), 3) IN {buckets}"
            )
            deliver(sources.read(source).where(bucket_filter), input_dir, source)
        if step == 1:
            with pytest.raises(StreamingQueryException, match="stopped before"):
                replace(flow, merge=merge_then_crash).drain(warehouse, input_dir)
        else:
            flow.drain(Warehouse(spark, warehouse.root), input_dir)
    return warehouse.read(spec).toArrow()


@pytest.fixture(scope="module")
def results(spark, odd_dir):
    sources = Sources.from_folder(spark, odd_dir)
    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(len(CASES)) as pool:
        patch.setattr(table, "SMALL_TABLE_BYTES", 0)
        return {
            name: pool.submit(stream_in_disorder, spark, sources, *case)
            for name, case in CASES.items()
        }


def test_running_stream_processes_new_files(spark, warehouse, odd_dir, tmp_path):
    orders_df = Sources.from_folder(spark, odd_dir).read("order_docs")
    input_dir = str(tmp_path / "inbox")
    query = flows.ORDERS.start(
        warehouse, input_dir, every="1 second", files_per_batch=1
    )
    try:
        deliver(orders_df.repartition(2), input_dir, "order_docs")
        query.processAllAvailable()
    finally:
        query.stop()
    assert warehouse.table(CURRENT_ORDERS).version() == 2
    assert_matches_arrow(
        warehouse.read(CURRENT_ORDERS),
        run_reference_query("stream_upsert_orders", odd_dir),
    )


def test_order_is_settled_once_late_arriving_customer_is_loaded(
    spark, warehouse, tmp_path
):
    def ingest_and_read_settlement(**source_rows):
        for source, rows in source_rows.items():
            deliver(
                make_source_df(spark, source, rows), str(tmp_path / "inbox"), source
            )
        flows.WAREHOUSE.drain(warehouse, str(tmp_path / "inbox"))
        return warehouse.read(SETTLEMENT.table).select(
            "restaurant_id", "restaurant_reward_sum"
        )

    assert ingest_and_read_settlement(
        restaurant_docs=[restaurant(1, "r1", products=["p1"])],
        order_docs=[order(1, "o1", "2022-10-01 12:00")],
        bonus_outbox=[make_payment(1, "o1", line("p1", 100))],
    ).isEmpty()
    assert_rows_equal(
        ingest_and_read_settlement(user_docs=[user(1, "u1")]), [("r1", 75)]
    )
