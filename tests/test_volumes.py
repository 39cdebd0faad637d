"""Test how much data the loads broadcast, shuffle and write."""

from dataclasses import replace

import pytest

from larder.operators import joins, repeats, surrogates
from larder.operators.merge import upsert
from larder.staging.landing import append_once, filter_new_rows
from larder.star import integrity, layer, tables
from larder.star.orders import store_orders
from larder.star.sales import ResolvedLines, checked_payments, resolve_payments
from larder.storage.scratch import materialize
from larder.storage.table import TableSpec
from larder.streaming.flow import deliver
from tests.made_up import line, order, make_payment, restaurant, user
from tests.support import (
    assert_rows_equal,
    to_multiset,
    get_exchange_row_counts,
    shuffles,
    make_sources,
)

pytestmark = pytest.mark.usefixtures("as_if_large")

STOCK_TABLE_SPEC = TableSpec(
    "layer/stock", {"name": "string", "seq": "int", "shelf": "int"}, ("name",)
)


def make_stock_df(spark, start, end, seq):
    return spark.range(start, end).selectExpr(
        "string(id) AS name", f"{seq} AS seq", "nullif(id % 3, 0) AS shelf"
    )


@pytest.fixture(autouse=True)
def small_heap(monkeypatch):
    monkeypatch.setattr(joins, "heap_bytes", lambda spark: 1 << 30)


def test_broadcast_size_is_bounded_for_large_key_sets(spark):
    df = spark.range(1_000_000)
    keys_df = spark.range(0, 1_000_000, 2)
    filtered_df = joins.key_filter(keys_df, ["id"])(df)
    filtered_df = filtered_df.selectExpr(
        "count_if(id % 2 = 0)", "count_if(id % 2 = 1) < 500"
    )
    lines_df = df.selectExpr(
        "id AS event_id", "if(id % 2 = 0, 'order', NULL) AS missing_parent"
    )
    accepted_stats_df = ResolvedLines(lines_df, 500_000).accepted.selectExpr(
        "count(*)", "min(event_id % 2)"
    )
    for result_df in (filtered_df, accepted_stats_df):
        assert max(get_exchange_row_counts(result_df, "Broadcast")) <= 1 << 17
    assert_rows_equal(filtered_df, [(500_000, True)])
    assert_rows_equal(accepted_stats_df, [(500_000, 1)])


def test_integrity_check_builds_per_table_key_filters_only_for_incremental_loads(
    spark, warehouse, monkeypatch
):
    def key_filter_spy(keys_df, on):
        filter_calls.append((to_multiset(keys_df, "table_name"), keys_df.inputFiles()))
        return joins.key_filter(keys_df, on)

    def load_and_verify(*docs):
        sources = make_sources(spark, restaurant_docs=docs)
        layer.load_star(warehouse, sources, [layer.RESTAURANTS, layer.PRODUCTS])
        integrity.verify_changes(warehouse)

    filter_calls = []
    first_doc = restaurant(1, "r1", products=["p1"])
    monkeypatch.setattr(integrity, "key_filter", key_filter_spy)
    load_and_verify(first_doc)
    assert not filter_calls
    load_and_verify(first_doc, restaurant(2, "r2", products=["p2"]))
    (files,) = (
        files
        for key_counts, files in filter_calls
        if key_counts == {("dim_products",): 2}
    )
    assert files and all("/dim_products/" in path for path in files)


def test_landing_shuffles_only_duplicate_rows(spark, warehouse, monkeypatch):
    monkeypatch.setattr(repeats, "SMALL_INPUT_BYTES", 0)
    log_table = warehouse.table(
        TableSpec("layer/log", {"id": "bigint", "text": "string"}, ("id",))
    )
    source_df = (
        spark.range(1000)
        .union(spark.range(490, 510))
        .selectExpr("id", "string(id) AS text")
    )
    source_df = materialize(source_df)
    assert append_once(log_table, source_df.where("id < 500"), None) == 500
    assert (
        sum(
            get_exchange_row_counts(
                filter_new_rows(source_df.where("id > 499"), 499, log_table), "Shuffle"
            )
        )
        <= 20
    )
    assert append_once(log_table, source_df, None) == 500
    assert_rows_equal(log_table.read(), [(n, str(n)) for n in range(1000)])


def test_upsert_does_not_shuffle_new_keys_to_join_existing_rows(spark, warehouse):
    table = warehouse.table(STOCK_TABLE_SPEC)
    upsert(table, make_stock_df(spark, 0, 100, 1))
    with shuffles() as shuffle_sizes, pytest.MonkeyPatch.context() as patch:
        patch.setattr(joins, "_BLOCKS", 64)
        assert upsert(table, make_stock_df(spark, 90, 2000, 2).coalesce(1)) == 1910
    assert max(shuffle_sizes) < 500
    assert to_multiset(table.read(), "seq") == {(1,): 90, (2,): 1910}


def test_stream_inputs_scratch_files_and_tables_use_zstd_compression(
    spark, warehouse, tmp_path
):
    df = make_stock_df(spark, 0, 10, 1)
    deliver(df, str(tmp_path), "stock")
    upsert(warehouse.table(STOCK_TABLE_SPEC), df)
    for stored_df in (
        spark.read.parquet(f"{tmp_path}/stock"),
        materialize(df),
        warehouse.read(STOCK_TABLE_SPEC),
    ):
        assert {path.split(".")[-2] for path in stored_df.inputFiles()} == {"zstd"}
        assert to_multiset(stored_df) == to_multiset(df)


@pytest.mark.parametrize("limit", [100, 100_000], ids=["sketched", "broadcast"])
def test_update_does_not_shuffle_unchanged_rows_in_partition(
    spark, warehouse, monkeypatch, limit
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", limit)
    table = warehouse.table(replace(STOCK_TABLE_SPEC, partition_by=("shelf",)))
    upsert(table, make_stock_df(spark, 0, 2000, 1))
    with shuffles() as shuffle_sizes:
        upsert(table, make_stock_df(spark, 0, 10, 2))
    assert max(shuffle_sizes) < 100
    assert to_multiset(table.read(), "seq") == {(1,): 1990, (2,): 10}


def test_bulk_insert_assigns_surrogate_keys_and_partitions_in_one_shuffle(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(surrogates, "ROWS_PER_LANE", 100)
    columns = {"id": "bigint", **STOCK_TABLE_SPEC.columns}
    spec = replace(
        STOCK_TABLE_SPEC, columns=columns, partition_by=("shelf",), surrogate=True
    )
    table = warehouse.table(spec)
    retry_table = warehouse.table(replace(spec, name="layer/retried"))
    with shuffles() as shuffle_sizes:
        upsert(table, make_stock_df(spark, 0, 1000, 1))
    assert shuffle_sizes == [1000]
    ids_before = to_multiset(table.read(), "name", "id")
    upsert(retry_table, make_stock_df(spark, 0, 1000, 1).repartition(3))
    assert to_multiset(retry_table.read(), "name", "id") == ids_before
    upsert(table, make_stock_df(spark, 900, 2000, 2))
    assert ids_before <= to_multiset(table.read(), "name", "id")
    counts_df = table.read().selectExpr("count(*)", "count(DISTINCT id)", "min(id) > 0")
    assert_rows_equal(counts_df, [(2000, 2000, True)])


def test_deduplication_shuffles_only_orders_with_multiple_versions(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(repeats, "SMALL_INPUT_BYTES", 0)
    versions_df = spark.range(1010).selectExpr(
        "string(id % 1000) AS order_key",
        "if(id < 1000, 'CLOSED', 'CANCELLED') AS order_status",
        *(f"'{name}' AS {name}_id" for name in ("restaurant", "user")),
        *(f"1L AS {name}_sk" for name in ("restaurant", "user", "timestamp")),
        *(
            f"TIMESTAMP_NTZ '2022-10-01' AS {name}"
            for name in ("order_ts", "update_ts")
        ),
        "id AS load_seq",
    )
    shuffle_sizes = []

    def upsert_spy(table, df, **options):
        shuffle_sizes.extend(get_exchange_row_counts(df, "Shuffle"))
        upsert(table, df, **options)

    monkeypatch.setattr("larder.star.orders.upsert", upsert_spy)
    store_orders(warehouse, versions_df)
    assert 0 < sum(shuffle_sizes) <= 20
    status_counts = to_multiset(warehouse.read(tables.DIM_ORDERS), "order_status")
    assert status_counts == {("CLOSED",): 990, ("CANCELLED",): 10}


@pytest.fixture
def payments(spark, warehouse):
    sources = make_sources(
        spark,
        user_docs=[user(1, "u1")],
        restaurant_docs=[restaurant(1, "r1", products=["p1", "p2"])],
        order_docs=[order(1, "o1", "2022-10-01 12:00")],
        bonus_outbox=[
            make_payment(1, "o1", line("p1", 1), line("p2", 2)),
            make_payment(2, "o2", line("p1", 3)),
        ],
    )
    layer.load_star(warehouse, sources, layer.SALES_DEPENDENCIES)
    return materialize(checked_payments(sources.read("bonus_outbox")))


def test_affected_day_is_set_on_one_line_and_only_when_facts_exist(warehouse, payments):
    assert (
        "restaurant_id" not in resolve_payments(warehouse, payments).lines.rows.columns
    )
    for _ in range(2):
        layer.SALES.merge(warehouse, payments)
    lines_df = resolve_payments(warehouse, payments).lines.accepted
    assert_rows_equal(
        lines_df.select("product_id", "restaurant_id"), [("p1", "r1"), ("p2", None)]
    )
    assert_rows_equal(
        warehouse.read(tables.AFFECTED_DAYS).select("restaurant_id"), [("r1",)]
    )


def test_finding_blocked_payments_does_not_shuffle_all_payments(warehouse, payments):
    events_df = resolve_payments(warehouse, payments).events
    assert get_exchange_row_counts(events_df, "Shuffle") == [1]
    assert_rows_equal(
        events_df.select("event_id", "missing_parent"), [(1, None), (2, "order")]
    )
