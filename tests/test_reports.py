"""Test audits and reports against small, hand-calculated examples."""

from datetime import date
from decimal import Decimal

from larder.reports import couriers, customers, finance, loyalty
from larder.star.views import DerivedStar
from tests.made_up import at, courier, delivery, event, line, make_payment
from tests.support import assert_rows_equal, make_df, make_source_df, make_sources


def rank(event_id, rank_id, award, event_ts):
    payload = {
        "user_id": 1,
        "rank_id": rank_id,
        "rank_name": "Gold",
        "rank_award": award,
    }
    return event(event_id, "user_rank", payload, event_ts)


def make_balance_event(event_id, balance, event_ts):
    return event(event_id, "user_balance", {"user_id": 1, "balance": balance}, event_ts)


def test_balance_is_validated_against_previous_balance_and_first_payments(spark):
    events = [
        rank(1, 1, 50, "2022-10-01"),
        make_payment(
            2,
            "o1",
            line("p1", 100, 20, 5),
            line("p1", 100, 0, 5),
            happened="2022-10-02",
        ),
        make_balance_event(3, 40, "2022-10-03"),
        make_payment(4, "o1", line("p1", 100, 0, 99), happened="2022-10-04"),
        make_balance_event(5, 47.5, "2022-10-05"),
        make_balance_event(6, 57.5, "2022-10-07"),
        rank(7, 2, 10, "2022-10-06"),
    ]
    mismatches_df = loyalty.find_balance_mismatches(
        make_source_df(spark, "bonus_outbox", events * 2)
    )
    assert_rows_equal(mismatches_df.drop("user_id", "event_ts"), [(5, 47.5, 40, 7.5)])


def test_grants_are_validated_against_rank_at_order_time(spark):
    events = [
        rank(1, 1, 0, "2022-09-01"),
        rank(2, 2, 0, "2022-10-01 10:00:00"),
        rank(3, 1, 0, "2022-10-01 10:00:01"),
        make_payment(
            4, "o1", line("right", 10.1, 0, 0.51), line("old rank", 100, 0, 3)
        ),
        make_payment(
            5, "o2", line("corrected", 100, 0, 1), line("corrected", 100, 0, 5)
        ),
    ]
    ranks = [
        (1, "Bronze", Decimal(3), Decimal(0)),
        (2, "Gold", Decimal(5), Decimal(500)),
    ]
    incorrect_grants_df = loyalty.find_incorrect_grants(
        make_source_df(spark, "bonus_outbox", events),
        make_source_df(spark, "bonus_ranks", ranks),
    )
    assert_rows_equal(incorrect_grants_df, [("o1", "old rank", 1, 2, 100, 3, 5)])


def test_shift_continues_across_midnight_and_gap_of_exactly_two_hours(spark):
    records = [
        delivery(1, "d1", "2022-10-01 23:00:00", tip="1.50"),
        delivery(2, "d2", "2022-10-02 01:00:00", order_sum=None, tip="2"),
        delivery(3, "d3", "2022-10-02 03:00:01"),
    ]
    sources = make_sources(
        spark, courier_records=[courier(1, "c1")], delivery_records=records
    )
    assert_rows_equal(
        couriers.sessionize_shifts(DerivedStar(sources).deliveries()),
        [
            ("c1", at("2022-10-01 23:00"), at("2022-10-02 01:00"), 2, 1000, 3.5),
            ("c1", at("2022-10-02 03:00:01"), at("2022-10-02 03:00:01"), 1, 1000, 0),
        ],
    )


def test_cohort_starts_with_first_closed_order(spark):
    orders = [
        ("ann", "CANCELLED", at("2022-10-05"), 99),
        ("ann", "CLOSED", at("2022-11-30"), 10),
        ("ann", "CLOSED", at("2023-01-01"), 20),
        ("ann", "CLOSED", at("2023-01-31"), None),
        ("bo", "CLOSED", at("2022-11-01"), 5),
        ("cy", "CLOSED", at("2023-01-15"), None),
    ]
    schema = (
        "user_id string, order_status string, order_ts timestamp_ntz, total_sum int"
    )
    assert_rows_equal(
        customers.build_cohorts(make_df(spark, schema, orders)),
        [
            (date(2022, 11, 1), 0, 2, 2, 2, 15, 1.0),
            (date(2022, 11, 1), 2, 2, 1, 2, 20, 0.5),
            (date(2023, 1, 1), 0, 1, 1, 1, 0, 1.0),
        ],
    )


def test_reconciliation_assigns_first_matching_verdict_to_each_order(spark):
    cases = {
        "ok": ("CLOSED", 100.99, [100]),
        "amount_differs": ("CLOSED", 101, [100]),
        "several_deliveries": ("CLOSED", 100, [50, 50]),
        "no_delivery": ("CLOSED", 100, []),
        "no_payment": ("CLOSED", None, []),
        "cancelled": ("CANCELLED", None, []),
        "cancelled_with_activity": ("CANCELLED", None, [None]),
        "unknown_order": (None, None, [100]),
    }
    orders = [(key, status, paid) for key, (status, paid, _) in cases.items() if status]
    deliveries = [
        (key, amount) for key, (*_, amounts) in cases.items() for amount in amounts
    ]
    reconciliation_df = finance.build_order_reconciliation(
        make_df(
            spark, "order_key string, order_status string, total_sum double", orders
        ),
        make_df(spark, "order_id string, order_sum int", deliveries),
    )
    assert_rows_equal(
        reconciliation_df.select("order_key", "verdict"), zip(cases, cases)
    )
