"""Tests for payout calculations on worked examples and for restating stored marts."""

from datetime import date
from decimal import Decimal

import pytest

from larder.marts import ledger
from larder.marts.pay import CODED, DOCUMENTED
from larder.marts.settlement import (
    SETTLEMENT,
    publish_settlement,
    build_settlement,
    read_settlement,
    update_settlement,
)
from larder.star.layer import SALES_DEPENDENCIES, SALES, load_star
from larder.star.views import DerivedStar
from tests.made_up import (
    at,
    courier,
    delivery,
    line,
    order,
    make_payment,
    restaurant,
    user,
)
from tests.support import assert_rows_equal, to_multiset, make_df, make_sources

OCTOBER_1 = date(2022, 10, 1)
OCTOBER_2 = date(2022, 10, 2)

RESTAURANTS = [
    restaurant(1, "r1", "One", ["p1", "p2"]),
    restaurant(2, "r2", "Two", ["p3"]),
]
ORDERS = [
    order(1, "o1", "2022-10-01 10:00"),
    order(2, "o2", "2022-10-01 10:00"),
    order(3, "o3", "2022-10-01 12:00", "CANCELLED"),
    order(4, "o4", "2022-10-02 09:30", restaurant_id="r2"),
    order(5, "o5", "2022-10-02 11:00", "OPEN", restaurant_id="r2"),
]
PAYMENTS = [
    make_payment(1, "o1", line("p1", 200, 20, 10), line("p2", 100.1, 0, 5)),
    make_payment(2, "o2", line("p1", 100, 0, 5)),
    make_payment(3, "o2", line("p1", 150, 10, 7.5)),
    make_payment(4, "o3", line("p1", 100)),
    make_payment(5, "o4", line("p3", 99.99, 0, 1)),
]
DELIVERIES = [
    delivery(1, "d1", "2023-10-05 12:00:00", "c1", "3", "2000", "100"),
    delivery(2, "d2", "2023-10-06 12:00:00", "c1", "4", "3000", "50.50"),
    delivery(3, "d3", "2023-10-31 23:59:59", "c1", "5", "2500", "0"),
    delivery(4, "d4", "2022-10-07 12:00:00", "c1", "5", "1000", "20"),
    delivery(5, "d5", "2023-10-08 12:00:00", "c2", "1", "1000", "10"),
    delivery(6, "d6", "2023-11-01 00:00:00", "c2", "5", "5000", "0"),
]


def parse_amounts(text):
    return tuple(map(Decimal, text.split()))


def make_mart_sources(spark, orders=(), payments=(), deliveries=()):
    return make_sources(
        spark,
        user_docs=[user(1, "u1")],
        restaurant_docs=RESTAURANTS,
        order_docs=[*ORDERS, *orders],
        bonus_outbox=[*PAYMENTS, *payments],
        courier_records=[courier(1, "c1"), courier(2, "c2")],
        delivery_records=[*DELIVERIES, *deliveries],
    )


def test_courier_pay_at_tier_boundaries(spark):
    cases = [
        (3.0, *parse_amounts("1000 100 100")),
        (3.0, *parse_amounts("2000 150 100")),
        (3.0, *parse_amounts("2001 100.05 100.05")),
        (4.0, *parse_amounts("2000 150 150")),
        (4.0, *parse_amounts("3000 210 210")),
        (4.5, *parse_amounts("2187.50 200 175")),
        (4.7, *parse_amounts("3000 240 240")),
        (4.9, *parse_amounts("2000 200 200")),
        (5.0, *parse_amounts("2500 250 250")),
        (3.0, None, *parse_amounts("200 100")),
    ]
    deliveries_df = make_df(spark, "rate double, order_sum decimal(14,6)", cases)
    assert_rows_equal(deliveries_df.selectExpr("*", CODED.pay, DOCUMENTED.pay), cases)


def test_settlement_reward_uses_unrounded_fee(spark, warehouse):
    for _ in range(2):
        publish_settlement(warehouse, DerivedStar(make_mart_sources(spark)))
    assert warehouse.table(SETTLEMENT.table).version() == 1
    assert_rows_equal(
        read_settlement(warehouse),
        [
            (
                "r1",
                "One",
                OCTOBER_1,
                2,
                *parse_amounts("450.10 30 22.50 112.53 307.58"),
            ),
            ("r2", "Two", OCTOBER_2, 1, *parse_amounts("99.99 0 1 25 74.99")),
        ],
    )


def test_date_cursor_leaves_earlier_dates_unchanged(spark, warehouse):
    publish_settlement(warehouse, DerivedStar(make_mart_sources(spark)))
    corrections = [
        make_payment(6, "o1", line("p1", 900)),
        make_payment(7, "o4", line("p3", 40)),
    ]
    publish_settlement(
        warehouse,
        DerivedStar(make_mart_sources(spark, payments=corrections)),
        OCTOBER_1,
    )
    totals_df = read_settlement(warehouse).select("orders_total_sum")
    assert_rows_equal(totals_df, [parse_amounts("450.10"), parse_amounts("40")])


def test_refresh_restates_only_affected_dates_and_updates_quarantine(spark, warehouse):
    mart = warehouse.table(SETTLEMENT.table)

    def refresh(**extra_rows):
        version = mart.version()
        sources = make_mart_sources(spark, **extra_rows)
        load_star(warehouse, sources, [*SALES_DEPENDENCIES, SALES])
        update_settlement(warehouse)
        assert to_multiset(mart.read()) == to_multiset(
            build_settlement(DerivedStar(sources))
        )
        return set(to_multiset(mart.changed_since(version), "settlement_date"))

    refresh()
    overpaid = [make_payment(6, "o4", line("p3", 100, 90))]
    assert refresh(payments=overpaid) == set()
    reasons_df = warehouse.read(SETTLEMENT.quarantine).select("restaurant_id", "reason")
    assert_rows_equal(reasons_df, [("r2", "restaurant_reward_sum_negative")])
    updated_orders = [order(6, "o4", "2022-08-05 09:30", restaurant_id="r1")]
    corrected = [*overpaid, make_payment(7, "o4", line("p3", 100))]
    assert refresh(orders=updated_orders, payments=corrected) == {(date(2022, 8, 5),)}
    assert warehouse.read(SETTLEMENT.quarantine).isEmpty()


@pytest.mark.parametrize(
    ("scheme", "first", "second"),
    [
        (CODED, "4 8500 4.25 2125 810 170.50 931.48", "1 1000 1 250 100 10 104.50"),
        (DOCUMENTED, "3 7500 4 1875 560 150.50 702.98", "1 1000 1 250 100 10 109.50"),
    ],
)
def test_previous_month_ledger_merge_preserves_other_months(
    spark, warehouse, scheme, first, second
):
    star = DerivedStar(make_mart_sources(spark))
    november = date(2023, 11, 10)
    for as_of in (november, date(2023, 12, 10), november):
        ledger.pay_last_month(warehouse, star, as_of, scheme)
    assert_rows_equal(
        ledger.read_previous_month_payouts(warehouse, november, scheme),
        [
            ("c1", "Rider", 2023, 10, *parse_amounts(first)),
            ("c2", "Rider", 2023, 10, *parse_amounts(second)),
        ],
    )
    assert warehouse.read(ledger.PAYOUTS[scheme].table).count() == 3


def test_quarantined_payout_does_not_fall_back_to_previous_year(spark, warehouse):
    prior_year_sources = make_sources(
        spark, courier_records=[courier(1, "c1")], delivery_records=DELIVERIES[3:4]
    )
    ledger.pay_last_month(
        warehouse, DerivedStar(prior_year_sources), date(2022, 11, 10), CODED
    )
    clawback = [delivery(7, "d7", "2023-10-09 12:00:00", tip="-900")]
    star = DerivedStar(make_mart_sources(spark, deliveries=clawback))
    november = date(2023, 11, 10)
    ledger.pay_last_month(warehouse, star, november, CODED)
    payouts_df = ledger.read_previous_month_payouts(warehouse, november, CODED)
    assert_rows_equal(payouts_df.select("courier_id"), [("c2",)])


def test_rebuild_overwrites_only_requested_month(spark, warehouse):
    ledger.rebuild_months(warehouse, DerivedStar(make_mart_sources(spark)))
    late_rows = [
        delivery(7, "d7", "2023-10-09 12:00:00"),
        delivery(8, "d8", "2022-10-09 12:00:00"),
    ]
    star = DerivedStar(make_mart_sources(spark, deliveries=late_rows))
    ledger.rebuild_months(warehouse, star, date(2022, 10, 15))
    stored_df = warehouse.read(ledger.MONTHLY_LEDGER.table).where("courier_id = 'c1'")
    assert_rows_equal(
        stored_df.select("settlement_year", "orders_count"), [(2022, 2), (2023, 3)]
    )


@pytest.mark.parametrize(
    ("scheme", "year"), [(CODED, 2023), (CODED, 2022), (DOCUMENTED, 2023)]
)
def test_delivery_reassigned_to_another_courier_is_paid_once(
    spark, warehouse, scheme, year
):
    delivery_ts = f"{year}-10-05 12:00:00"
    november = date(2023, 11, 10)
    records = [
        delivery(1, "d1", delivery_ts, "c2"),
        delivery(2, "d1", delivery_ts, "c1"),
    ]
    records.append(delivery(3, "d2", "2023-09-05 12:00:00", "c1"))

    def run_payout(as_of, *courier_ids):
        couriers = [
            courier(seq, courier_id) for seq, courier_id in enumerate(courier_ids)
        ]
        star = DerivedStar(
            make_sources(spark, courier_records=couriers, delivery_records=records)
        )
        ledger.pay_last_month(warehouse, star, as_of, scheme)

    run_payout(date(2023, 10, 10), "c1")
    run_payout(november, "c1")
    run_payout(november, "c1", "c2")
    stored_df = warehouse.read(ledger.PAYOUTS[scheme].table)
    assert_rows_equal(
        stored_df.select("courier_id", "settlement_month"), [("c1", 9), ("c2", 10)]
    )
