"""Tests for the physical plan properties that the jobs rely on at scale."""

import re

import pytest
from larder.decoding.payments import explode_payment_lines, valid_payments
from larder.marts.ledger import build_monthly_ledger
from larder.operators import batching
from larder.operators.joins import lookup
from larder.sources.catalog import Sources
from larder.star.views import open_star
from larder.storage.cursors import LAST_ID
from tests.support import executed_plan, settings

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.mark.parametrize("how", ["left", "inner", "left_semi"])
def test_lookup_uses_skew_join_between_aggregations_on_join_key(spark, how):
    fact_df = spark.range(0, 90_000, 1, 8).selectExpr(
        "if(id % 3 > 0, 0, id % 999) AS k", "id AS v"
    )
    dim_df = spark.range(2_000).selectExpr("id % 1000 AS k").groupBy("k").count()
    skew_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    }
    with settings(spark, skew_conf):
        join_plan = executed_plan(fact_df.join(dim_df, "k", how).groupBy("k").sum("v"))
        lookup_plan = executed_plan(
            lookup(fact_df, dim_df, ["k"], how).groupBy("k").sum("v")
        )
    assert "skew=true" in lookup_plan and "skew=true" not in join_plan


def test_cursor_predicate_is_pushed_down_to_scan(spark, warehouse, small_dir):
    warehouse.cursors.save("job", **{LAST_ID: 7})
    outbox_df = Sources.from_folder(spark, small_dir).read("bonus_outbox")
    plan = executed_plan(warehouse.cursors.increment("job", outbox_df, "id").rows)
    assert re.search(r"PushedFilters: \[[^\]]*GreaterThan\(id,7\)", plan)


def test_payments_are_decoded_once_in_jvm_without_shuffle(spark, small_dir):
    outbox_df = Sources.from_folder(spark, small_dir).read("bonus_outbox")
    plan = executed_plan(
        explode_payment_lines(valid_payments(outbox_df)).where(
            "user_id > 0 AND price > 0"
        )
    )
    assert plan.count("from_json(") == 2, "the typed reading and its fallback"
    assert "Exchange" not in plan and "Python" not in plan
    assert "EqualTo(event_type,bonus_transaction)" in plan


def test_monthly_ledger_decodes_couriers_once(spark, small_dir):
    star = open_star(spark, small_dir)
    ledger_plan, couriers_plan = map(
        executed_plan, (build_monthly_ledger(star), star.couriers())
    )
    assert ledger_plan.count("from_json(") == couriers_plan.count("from_json(") > 0


def test_orders_plan_prunes_menu_column(spark, small_dir):
    assert "menu" not in executed_plan(open_star(spark, small_dir).orders())


def test_take_oldest_uses_top_k_tree_reduction_for_many_partitions(spark, monkeypatch):
    monkeypatch.setattr(batching, "_FAN_IN", 3)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "400"}):
        oldest_df = batching._take_oldest(
            spark.range(0, 1000, 1, 20).selectExpr("-id AS t"), "t", 5
        )
    plan = executed_plan(oldest_df)
    assert [row.t for row in oldest_df.collect()] == list(range(-999, -994))
    assert re.findall(r"RoundRobinPartitioning\((\d+)\)", plan) == ["3", "7"]
    assert "Coalesce" not in plan
