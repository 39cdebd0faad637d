"""Finance reports: statements, trends and margins from the marts, and pre-payout audits."""

from pyspark.sql import DataFrame

from larder.decoding.documents import CANCELLED
from larder.functions.expressions import first_matching_label, alias_expressions
from larder.functions.money import TOTAL, cast_to_total, total
from larder.operators.intervals import interval_lookup
from larder.operators.joins import union_all
from larder.operators.rollups import aggregate_by_restaurant_and_month

_IS_CANCELLED = f"order_status = '{CANCELLED}'"

# The courier service reports whole currency units, so differences below 1 count as a match.
_RECONCILIATION_RULES = {
    "unknown_order": "order_status IS NULL",
    "cancelled": f"{_IS_CANCELLED} AND paid_sum IS NULL AND deliveries = 0",
    "cancelled_with_activity": _IS_CANCELLED,
    "no_payment": "paid_sum IS NULL",
    "no_delivery": "deliveries = 0",
    "several_deliveries": "deliveries > 1",
    "amount_differs": "delivered_sum IS NULL OR abs(delivered_sum - paid_sum) >= 1",
    "ok": "true",
}


def build_monthly_statements(settlement: DataFrame) -> DataFrame:
    """Sum the already rounded daily settlements by restaurant and month, with subtotals."""
    amount_columns = (
        "orders_total_sum",
        "order_processing_fee",
        "restaurant_reward_sum",
    )
    return aggregate_by_restaurant_and_month(
        settlement,
        "settlement_month",
        settled_days="count(*)",
        orders_count="sum(orders_count)",
        **{name: total(name) for name in amount_columns},
    )


def compute_monthly_margin(settlement: DataFrame, ledger: DataFrame) -> DataFrame:
    """Compute monthly totals and margin: fee income plus tips minus courier payouts."""
    sales = settlement.selectExpr(
        "settlement_month",
        "orders_total_sum",
        "order_processing_fee AS fee_income",
        "restaurant_reward_sum AS restaurant_payout",
    )
    payouts = ledger.selectExpr(
        "make_date(settlement_year, settlement_month, 1) AS settlement_month",
        "courier_reward_sum AS courier_payout",
        "courier_tips_sum AS tips",
    )
    combined = union_all([sales, payouts])
    totals = alias_expressions(
        **{name: total(name) for name in combined.columns if name != "settlement_month"}
    )
    monthly_totals = combined.groupBy("settlement_month").agg(*totals)
    return monthly_totals.selectExpr(
        "*", f"{cast_to_total('fee_income + tips - courier_payout')} AS margin"
    )


def compute_daily_trend(settlement: DataFrame) -> DataFrame:
    """Compute each restaurant's daily revenue, rolling 7-day sums and month-to-date reward.

    Missing dates between a restaurant's first and last settlement are filled with zero amounts.
    """
    restaurant_window = "PARTITION BY restaurant_id ORDER BY settlement_date"
    month_window = (
        "PARTITION BY restaurant_id, last_day(settlement_date) ORDER BY settlement_date"
    )

    def build_window_sum(alias: str, column: str, window: str) -> str:
        return (
            cast_to_total(f"coalesce(sum({column}) OVER ({window}), 0)")
            + f" AS {alias}"
        )

    date_ranges = settlement.selectExpr(
        "*",
        f"coalesce(lead(settlement_date) OVER ({restaurant_window}) - 1, settlement_date) AS quiet_until",
    )
    days = date_ranges.selectExpr(
        "*", "explode(sequence(settlement_date, quiet_until)) AS day"
    )
    return days.selectExpr(
        "restaurant_id",
        f"{cast_to_total('if(day = settlement_date, orders_total_sum, 0)')} AS revenue",
        "if(day = settlement_date, restaurant_reward_sum, 0) AS reward",
        "day AS settlement_date",
    ).selectExpr(
        "restaurant_id",
        "settlement_date",
        "revenue",
        build_window_sum(
            "revenue_7d", "revenue", f"{restaurant_window} ROWS 6 PRECEDING"
        ),
        build_window_sum(
            "previous_7d",
            "revenue",
            f"{restaurant_window} ROWS BETWEEN 13 PRECEDING AND 7 PRECEDING",
        ),
        build_window_sum(
            "reward_month_to_date", "reward", f"{month_window} ROWS UNBOUNDED PRECEDING"
        ),
    )


def build_order_reconciliation(
    order_totals: DataFrame, deliveries: DataFrame
) -> DataFrame:
    """Reconcile paid and delivered amounts for every order present in either system."""
    delivery_totals = deliveries.groupBy(*alias_expressions(order_key="order_id")).agg(
        *alias_expressions(
            trips="count(*)", delivered_sum=cast_to_total("sum(order_sum)")
        )
    )
    joined = order_totals.join(delivery_totals, "order_key", "full").selectExpr(
        "order_key",
        "order_status",
        f"{cast_to_total('total_sum')} AS paid_sum",
        "coalesce(trips, 0) AS deliveries",
        "delivered_sum",
    )
    return joined.selectExpr(
        "*", f"{first_matching_label(_RECONCILIATION_RULES)} AS verdict"
    )


def find_mispriced_sales(order_lines: DataFrame, prices: DataFrame) -> DataFrame:
    """Return sales whose charged price differs from the restaurant's menu price at order time."""
    sales = order_lines.selectExpr(
        "order_key",
        "product_id",
        "restaurant_id",
        "order_ts",
        "price AS charged_price",
        "count",
    )
    menu_prices = prices.withColumnRenamed("price", "menu_price")
    overcharge = (
        f"try_cast((charged_price - menu_price) * count AS {TOTAL}) AS overcharge"
    )
    return (
        interval_lookup(sales, menu_prices, ["restaurant_id", "product_id"], "order_ts")
        .where("NOT (charged_price <=> menu_price)")
        .selectExpr("* EXCEPT (count)", overcharge)
    )
