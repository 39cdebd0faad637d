"""Loyalty reports: account state, outstanding points liability, and balance and grant audits."""

from pyspark.sql import DataFrame

from larder.decoding.accounts import BALANCE_EVENT, RANK_EVENT, get_valid_account_events
from larder.decoding.payments import (
    sum_over_lines,
    get_latest_payment_lines,
    valid_payments,
)
from larder.functions.expressions import alias_expressions
from larder.functions.money import TOTAL, cast_to_total
from larder.history.ranks import build_rank_intervals
from larder.operators.intervals import interval_lookup
from larder.operators.joins import lookup, union_all
from larder.operators.ordered import (
    lead_value,
    order_within_key,
    lag_value,
    running_sum,
)
from larder.operators.versions import first_per_key
from larder.sources.catalog import Sources

_EVENT_ORDER = ("event_ts", "event_id")


def account_states(outbox: DataFrame) -> DataFrame:
    """Return each account's latest balance, latest rank and peak balance.

    ``outbox`` may be a streaming DataFrame.
    """

    def latest_event_expr(event_type: str, column: str) -> str:
        return f"max(if(event_type = '{event_type}', struct(event_ts, event_id, {column}), NULL))"

    aggregations = alias_expressions(
        reported=latest_event_expr(BALANCE_EVENT, "balance"),
        ranked=latest_event_expr(RANK_EVENT, "rank_id"),
        peak_balance="max(balance)",
    )
    accounts = get_valid_account_events(outbox).groupBy("user_id").agg(*aggregations)
    return accounts.selectExpr(
        "user_id",
        "reported.balance",
        "reported.event_ts AS balance_ts",
        "ranked.rank_id",
        "ranked.event_ts AS rank_ts",
        "peak_balance",
    )


def summarize_accounts(sources: Sources) -> DataFrame:
    """Return each account's owner, balance, rank, spending and the rank earned by that spending."""
    outbox = sources.read("bonus_outbox")
    accounts = sources.read("bonus_users").selectExpr("id AS user_id", "order_user_id")
    owners = (
        sources.read("user_docs")
        .where("name IS NOT NULL")
        .groupBy(*alias_expressions(order_user_id="_id"))
        .agg(*alias_expressions(user_name="max_by(name, struct(update_ts, load_seq))"))
    )
    payment_lines = get_latest_payment_lines(outbox, "user_id", "product_cost")
    spending = payment_lines.groupBy("user_id").agg(
        *alias_expressions(cost="sum(product_cost)")
    )
    # Ranks are a small config table that doesn't grow with the data, so they fit in one array.
    rank_thresholds = sources.read("bonus_ranks").selectExpr(
        "collect_list((min_payment_threshold, id))"
    )
    earned_rank_expr = "array_max(filter(ladder, step -> step.min_payment_threshold <= coalesce(cost, 0))).id"
    return (
        lookup(accounts, owners, ["order_user_id"])
        .join(account_states(outbox), "user_id", "left")
        .join(spending, "user_id", "left")
        .withColumn("ladder", rank_thresholds.scalar())
        .selectExpr(
            *accounts.columns,
            "user_name",
            "balance",
            "rank_id",
            f"{cast_to_total('coalesce(cost, 0)')} AS spent",
            f"{earned_rank_expr} AS earned_rank_id",
        )
    )


def find_balance_mismatches(outbox: DataFrame) -> DataFrame:
    """Find reported balances that differ from the previous balance plus the movements since.

    Only an order's first payment affects the balance; later ones are resends or corrections.
    """
    movement_expr = sum_over_lines("line.bonus_grant - line.bonus_payment")
    payments = valid_payments(outbox).where("size(lines) > 0")
    payments = payments.selectExpr(
        "order_id", "user_id", *_EVENT_ORDER, f"{movement_expr} AS movement"
    )
    first_payments = first_per_key(payments, ["order_id"], _EVENT_ORDER).drop(
        "order_id"
    )
    account_events = get_valid_account_events(outbox).selectExpr(
        "user_id", *_EVENT_ORDER, "rank_award AS movement", "balance"
    )
    balance_events = (
        order_within_key(
            union_all([first_payments, account_events.distinct()]),
            ["user_id"],
            _EVENT_ORDER,
        )
        .annotate(moved=running_sum("movement"))
        .where("balance IS NOT NULL")
        .annotate(unmoved=lag_value("balance - moved"))
    )
    expected_expr = "coalesce(unmoved, 0) + moved"
    return balance_events.rows.where(f"balance <> {expected_expr}").selectExpr(
        "event_id",
        "user_id",
        "event_ts",
        "balance AS reported_balance",
        f"{cast_to_total(expected_expr)} AS expected_balance",
        f"{cast_to_total(f'balance - ({expected_expr})')} AS difference",
    )


def find_incorrect_grants(outbox: DataFrame, ranks: DataFrame) -> DataFrame:
    """Find current payment lines whose grant doesn't match the account's rank at order time."""
    payment_lines = get_latest_payment_lines(
        outbox, "user_id", "order_date", "product_cost", "bonus_grant"
    )
    rank_intervals = build_rank_intervals(outbox, ranks).drop("rank_name")
    lines_with_rank = interval_lookup(
        payment_lines, rank_intervals, ["user_id"], "order_date"
    )
    return lines_with_rank.selectExpr(
        "order_id",
        "product_id",
        "user_id",
        "rank_id",
        "product_cost",
        "bonus_grant",
        f"try_cast(product_cost * bonus_percent * 0.01 AS {TOTAL}) AS expected_grant",
    ).where("NOT (expected_grant <=> bonus_grant)")


def compute_daily_liability(outbox: DataFrame) -> DataFrame:
    """Compute the total outstanding points at the end of each day.

    A running sum of daily balance changes avoids generating rows for an account's inactive days.
    """
    daily_balances = (
        get_valid_account_events(outbox, BALANCE_EVENT)
        .groupBy("user_id", *alias_expressions(day="CAST(event_ts AS date)"))
        .agg(*alias_expressions(closing="max_by(balance, struct(event_ts, event_id))"))
        .selectExpr(
            "*",
            "lag(closing, 1, 0) OVER (PARTITION BY user_id ORDER BY day) AS opening",
        )
    )
    daily_changes = daily_balances.groupBy("day").agg(
        *alias_expressions(
            points="sum(closing - opening)",
            holders="sum(int(closing > 0) - int(opening > 0))",
        )
    )
    running_totals = order_within_key(daily_changes, [], ["day"]).annotate(
        held=running_sum("points"),
        holding=running_sum("holders"),
        next_day=lead_value("day"),
    )
    fill_dates_expr = (
        "explode(sequence(day, coalesce(next_day - 1, day))) AS balance_date"
    )
    return running_totals.rows.selectExpr("*", fill_dates_expr).selectExpr(
        "balance_date",
        f"{cast_to_total('held')} AS outstanding",
        "holding AS accounts_with_points",
        f"{cast_to_total('if(balance_date = day, points, 0)')} AS net_change",
    )
