"""Brute-force checks that SQL can't express: ids, JSON text, estimates, models and reruns."""

import json
import math
from collections import Counter, defaultdict
from datetime import date, datetime
from decimal import Decimal
from functools import partial

from larder.defaults import AS_OF
from larder.sources.catalog import get_sequence_column
from tests.support import run_reference_query, run_sql

CHECKS = {}
NEW_YEAR = datetime(2023, 1, 1)


def register_check(*names):
    def register(check):
        CHECKS.update(dict.fromkeys(names, check))
        return check

    return register


def get_expected_rows(name, source_dir, seen_at=None):
    return run_reference_query(name, source_dir, seen_at).to_pylist()


def read_source_rows(source, source_dir):
    rows = run_sql(f"SELECT * FROM {source}", source_dir).to_pylist()
    return {row[get_sequence_column(source)]: row for row in rows}


def grouped(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def index_by_key(rows, *columns):
    """Index rows by the given columns, asserting that the key is unique."""
    by_key = {tuple(row[name] for name in columns): row for row in rows}
    assert len(by_key) == len(rows)
    return by_key


def parse_exact_json(text):
    return json.loads(text, parse_float=Decimal, parse_int=Decimal)


def frozen(value):
    """Convert a JSON value to a hashable form."""
    if isinstance(value, dict):
        return frozenset((key, frozen(item)) for key, item in value.items())
    return tuple(map(frozen, value)) if isinstance(value, list | tuple) else value


def parse_canonical_json(text):
    """Parse JSON text, asserting that it has sorted keys and no Unicode escapes."""

    def check_sorted_keys(pairs):
        assert [key for key, _ in pairs] == sorted(dict(pairs))
        return dict(pairs)

    assert "\\u" not in text
    return json.loads(
        text,
        parse_float=Decimal,
        parse_int=Decimal,
        object_pairs_hook=check_sorted_keys,
    )


def closed_orders(source_dir):
    return [
        row
        for row in get_expected_rows("dim_orders", source_dir)
        if row["order_status"] == "CLOSED"
    ]


def get_timed_deliveries(source_dir):
    rows = get_expected_rows("join_delivery_star", source_dir)
    return [
        row
        for row in rows
        if row["seconds_taken"] is not None and row["seconds_taken"] >= 0
    ]


@register_check(
    "dim_users", "dim_restaurants", "dim_timestamps", "dim_products", "dim_couriers"
)
@register_check("dim_orders", "fct_deliveries", "fct_product_sales", "upsert_by_key")
def ids_are_unique_and_positive(rows, source_dir):
    assert all(surrogate_key > 0 for (surrogate_key,) in index_by_key(rows, "id"))


@register_check("canonicalize_payloads")
def equal_values_share_a_text_and_a_first_event(rows, source_dir):
    events = [
        row
        for row in get_expected_rows("outbox_objects", source_dir)
        if row["doc"] is not None
    ]
    payloads = {
        row["id"]: (row["event_type"], parse_exact_json(row["event_value"]))
        for row in events
    }
    results = index_by_key(rows, "event_id")
    assert {event_id for (event_id,) in results} == set(payloads)
    ids_by_payload = grouped(payloads, lambda event_id: frozen(payloads[event_id]))
    for row in rows:
        payload = payloads[row["event_id"]]
        assert parse_canonical_json(row["canonical"]) == payload[1]
        assert row["first_event_id"] == min(ids_by_payload[frozen(payload)])
        assert row["canonical"] == results[row["first_event_id"],]["canonical"]


@register_check("load_exceptions")
def rows_set_aside_are_those_that_did_not_load(rows, source_dir):
    row_counts = Counter()
    for row in rows:
        row_counts[row["table_name"]] += row["row_count"]
    for table, queue in (("dim_orders", "order"), ("fct_product_sales", "payment")):
        candidates = get_expected_rows(f"{queue}_candidates", source_dir)
        assert row_counts[f"{table}_waiting"] == sum(
            bool(row["missing_parent"]) for row in candidates
        )
    users, events = (
        read_source_rows(name, source_dir).values()
        for name in ("user_docs", "bonus_outbox")
    )
    assert row_counts["dim_users_rejects"] == sum(
        None in (row["name"], row["login"]) for row in users
    )
    payment_count = sum(row["event_type"] == "bonus_transaction" for row in events)
    assert row_counts["fct_product_sales_rejects"] == payment_count - len(
        get_expected_rows("valid_payments", source_dir)
    )


@register_check("approx_active_customers")
def customer_counts_are_close(rows, source_dir):
    users = defaultdict(list)
    for order in closed_orders(source_dir):
        restaurant_id = order["restaurant_id"]
        month = order["order_ts"].date().replace(day=1)
        users["restaurant_month", restaurant_id, month].append(order["user_id"])
        users["restaurant", restaurant_id, None].append(order["user_id"])
        users["month", None, month].append(order["user_id"])
        users["total", None, None].append(order["user_id"])
    groups = index_by_key(rows, "level", "restaurant_id", "order_month")
    assert set(groups) == set(users)
    for group, row in groups.items():
        exact = len(set(users[group]))
        assert row["orders_count"] == len(users[group])
        assert row["customers"] >= 1 and abs(row["customers"] - exact) <= max(
            2, 0.05 * exact
        )


@register_check("approx_delivery_percentiles")
def percentiles_are_close_in_rank(rows, source_dir):
    by_month_hour = grouped(
        get_timed_deliveries(source_dir),
        lambda row: (row["delivery_month"], row["order_ts"].hour),
    )
    assert set(index_by_key(rows, "delivery_month", "order_hour")) == set(by_month_hour)
    for row in rows:
        durations = sorted(
            d["seconds_taken"]
            for d in by_month_hour[row["delivery_month"], row["order_hour"]]
        )
        assert row["deliveries"] == len(durations)
        for percentile in (50, 90, 99):
            min_rank = max(math.floor((percentile - 0.5) * len(durations) / 100), 1)
            max_rank = math.ceil((percentile + 0.5) * len(durations) / 100)
            assert (
                durations[min_rank - 1]
                <= row[f"p{percentile}_seconds"]
                <= durations[max_rank - 1]
            )


@register_check("approx_frequent_products")
def frequent_products_are_found_and_rare_ones_are_not(rows, source_dir):
    line_counts = Counter(
        row["product_id"] for row in get_expected_rows("explode_payments", source_dir)
    )
    total = line_counts.total()
    reported = index_by_key(rows, "product_id")
    assert all(
        (product,) in reported
        for product in line_counts
        if line_counts[product] > total / 1000
    )
    for (product,), row in reported.items():
        assert line_counts[product] >= total / 2000 and row["total_lines"] == total
        assert abs(row["estimated_lines"] - line_counts[product]) <= total / 2000


@register_check("predict_delivery_time")
def every_later_delivery_is_predicted(rows, source_dir):
    holdout = [
        row
        for row in get_timed_deliveries(source_dir)
        if row["delivery_ts"] >= NEW_YEAR
    ]
    assert sorted(
        (row["delivery_id"], row["actual_seconds"]) for row in rows
    ) == sorted((row["delivery_id"], row["seconds_taken"]) for row in holdout)
    assert all(0 <= row["predicted_seconds"] < math.inf for row in rows)


@register_check("predict_order_cancellation")
def every_later_order_is_scored(rows, source_dir):
    holdout = [
        row
        for row in get_expected_rows("dim_orders", source_dir)
        if row["order_ts"] >= NEW_YEAR
    ]
    assert sorted((row["order_key"], row["cancelled"]) for row in rows) == sorted(
        (row["order_key"], row["order_status"] == "CANCELLED") for row in holdout
    )
    assert all(0 <= row["probability"] <= 1 for row in rows)


@register_check("forecast_restaurant_orders")
def every_open_restaurant_is_forecast_daily(rows, source_dir):
    orders = closed_orders(source_dir)
    counts = Counter((row["restaurant_id"], row["order_ts"].date()) for row in orders)
    active_ids = {
        restaurant_id for restaurant_id, day in counts if day < date(2023, 2, 1)
    }
    forecasts = index_by_key(rows, "restaurant_id", "forecast_date")
    assert set(forecasts) == {
        (restaurant_id, date(2023, 2, day))
        for restaurant_id in active_ids
        for day in range(1, 29)
    }
    for key, row in forecasts.items():
        assert (
            row["actual_orders"] == counts[key]
            and 0 <= row["forecast_orders"] < math.inf
        )


@register_check("recommend_restaurants")
def every_customer_gets_untried_restaurants(rows, source_dir):
    history = [row for row in closed_orders(source_dir) if row["order_ts"] < NEW_YEAR]
    group_by_user = partial(grouped, key=lambda row: row["user_id"])
    known_ids = {row["restaurant_id"] for row in history}
    recommendations = group_by_user(rows)
    assert set(recommendations) <= set(group_by_user(history))
    for user_id, orders in group_by_user(history).items():
        candidate_ids = known_ids - {row["restaurant_id"] for row in orders}
        ranked = sorted(recommendations[user_id], key=lambda row: row["place"])
        scores = [row["score"] for row in ranked]
        assert [row["place"] for row in ranked] == list(
            range(1, min(5, len(candidate_ids)) + 1)
        )
        assert {
            restaurant_id for (restaurant_id,) in index_by_key(ranked, "restaurant_id")
        } <= candidate_ids
        assert scores == sorted(scores, reverse=True) and all(
            map(math.isfinite, scores)
        )


@register_check("segment_customers")
def every_customer_is_profiled(rows, source_dir):
    paid_by_order = {
        row["order_key"]: row["paid_sum"] or 0
        for row in get_expected_rows("reconcile_orders", source_dir)
    }
    orders_by_user = grouped(closed_orders(source_dir), lambda row: (row["user_id"],))
    assert set(index_by_key(rows, "user_id")) == set(orders_by_user)
    for row in rows:
        orders = orders_by_user[row["user_id"],]
        last_order_date = max(order["order_ts"] for order in orders).date()
        assert row["recency_days"] == max((AS_OF.date() - last_order_date).days, 0)
        assert row["orders_count"] == len(orders) and row["segment"] in range(5)
        assert row["revenue"] == sum(
            paid_by_order[order["order_key"]] for order in orders
        )
