"""Reporting jobs. ``source_dir`` may contain source tables or a loaded warehouse."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from larder.decoding.payments import valid_payments
from larder.defaults import AS_OF
from larder.history.restaurants import build_price_intervals
from larder.marts.ledger import compute_previous_month_payouts, build_monthly_ledger
from larder.marts.pay import CODED
from larder.marts.payouts import union_payouts
from larder.marts.settlement import (
    SETTLEMENT,
    compute_daily_settlement,
    build_settlement,
)
from larder.reports import (
    couriers,
    customers,
    estimates,
    finance,
    loyalty,
    products,
    wide,
)
from larder.session import run_in_parallel
from larder.staging.landing import open_sources
from larder.star.views import open_star
from larder.storage.scratch import scratch_scope
from larder.storage.warehouse import Warehouse


@scratch_scope()
def join_sales_star(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the wide sales table: facts joined to their order, restaurant, product and customer."""
    table = Warehouse(spark, warehouse_dir).table(wide.WIDE_SALES)
    table.replace(wide.build_wide_sales(open_star(spark, source_dir)))
    return table.read().drop("order_month")


def join_delivery_star(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the wide delivery table: facts with their courier, month, order and duration."""
    table = Warehouse(spark, warehouse_dir).table(wide.WIDE_DELIVERIES)
    table.replace(wide.build_wide_deliveries(open_star(spark, source_dir)))
    return table.read()


def join_truncated_second(spark: SparkSession, source_dir: str) -> DataFrame:
    """Show which deliveries a join to a per-order time dimension would drop or duplicate.

    This explains discrepancies with ledgers that were built on such a dimension.
    """
    star = open_star(spark, source_dir)
    return wide.count_same_second_orders(star.deliveries(), star.orders())


def settlement_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Roll up daily settlements into monthly restaurant statements, subtotals and a grand total."""
    return finance.build_monthly_statements(
        build_settlement(open_star(spark, source_dir))
    )


def platform_margin_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Combine both marts into the platform's monthly fee income, courier cost and margin."""
    star = open_star(spark, source_dir)
    return finance.compute_monthly_margin(
        build_settlement(star), build_monthly_ledger(star)
    )


def restaurant_revenue_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build a gap-free daily series per restaurant with weekly revenue and month-to-date reward."""
    return finance.compute_daily_trend(build_settlement(open_star(spark, source_dir)))


def reconcile_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reconcile each order across the order, bonus and courier systems before payouts are made."""
    star = open_star(spark, source_dir)
    return finance.build_order_reconciliation(star.order_totals(), star.deliveries())


def quarantined_payouts(
    spark: SparkSession, source_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """List quarantined daily settlements and previous-month courier payouts, with the reason."""
    star = open_star(spark, source_dir)
    daily_settlements = SETTLEMENT.checked(
        compute_daily_settlement(star.order_totals(), star.restaurants())
    )
    courier_payouts = compute_previous_month_payouts(star, as_of, CODED)
    return union_payouts(daily_settlements, courier_payouts, "reason").where(
        "reason IS NOT NULL"
    )


def sales_price_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find sales whose charged price differs from the menu price at order time."""
    restaurant_docs = open_sources(spark, source_dir).read("restaurant_docs")
    order_lines, price_intervals = run_in_parallel(
        spark,
        open_star(spark, source_dir).order_lines,
        lambda: build_price_intervals(restaurant_docs),
    )
    return finance.find_mispriced_sales(order_lines, price_intervals)


def tiered_payout(spark: SparkSession, source_dir: str) -> DataFrame:
    """Itemise the pay for every delivery under both schemes, so that a courier can check it."""
    return couriers.compute_pay_per_delivery(open_star(spark, source_dir).deliveries())


def courier_ledger_variance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the difference between the coded and documented pay schemes per courier and month."""
    return couriers.compute_pay_variance(open_star(spark, source_dir).deliveries())


def courier_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank couriers each month by rating, and show their exact delivery-time percentiles."""
    return couriers.build_scorecards(open_star(spark, source_dir).delivered_orders())


def courier_shifts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sessionize each courier's deliveries into shifts, splitting on idle gaps over two hours."""
    return couriers.sessionize_shifts(open_star(spark, source_dir).deliveries())


def bonus_account_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each loyalty account's owner, balance, spending, current rank and earned rank."""
    return loyalty.summarize_accounts(open_sources(spark, source_dir))


def bonus_balance_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find reported balances that payments and awards since the previous report don't explain."""
    return loyalty.find_balance_mismatches(
        open_sources(spark, source_dir).read("bonus_outbox")
    )


def bonus_grant_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find payment lines whose granted points don't match the account's rank at order time."""
    sources = open_sources(spark, source_dir)
    return loyalty.find_incorrect_grants(
        sources.read("bonus_outbox"), sources.read("bonus_ranks")
    )


def bonus_liability_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the total outstanding bonus points at the end of each day."""
    return loyalty.compute_daily_liability(
        open_sources(spark, source_dir).read("bonus_outbox")
    )


def top_products(spark: SparkSession, source_dir: str, top_n: int = 3) -> DataFrame:
    """List each restaurant's best-selling products per month."""
    star = open_star(spark, source_dir)
    return products.rank_best_sellers(star.order_lines(), star.products(), top_n)


def products_bought_together(
    spark: SparkSession, source_dir: str, min_baskets: int = 3
) -> DataFrame:
    """Find pairs of products that are frequently ordered together."""
    return products.find_product_pairs(
        open_star(spark, source_dir).order_lines(), min_baskets
    )


def customer_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report retention and spending for monthly customer cohorts."""
    return customers.build_cohorts(open_star(spark, source_dir).order_totals())


def link_user_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group customer accounts that are connected through reassigned logins."""
    return customers.group_linked_accounts(
        open_sources(spark, source_dir).read("user_docs")
    )


def approx_active_customers(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Estimate distinct customers by restaurant and month, from stored mergeable sketches."""
    sketch_table = Warehouse(spark, warehouse_dir).table(estimates.CUSTOMER_SKETCHES)
    sketch_table.replace(
        estimates.build_customer_sketches(open_star(spark, source_dir).closed_orders())
    )
    return estimates.estimate_active_customers(sketch_table.read())


def approx_delivery_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate median and tail percentiles of delivery time per month and order hour."""
    return estimates.estimate_delivery_percentiles(
        open_star(spark, source_dir).delivered_orders()
    )


def approx_frequent_products(
    spark: SparkSession, source_dir: str, min_share: float = 0.00075
) -> DataFrame:
    """Find the most frequent products in payment events, with estimated counts.

    The default ``min_share`` reports every product above 0.1% of the lines and none below 0.05%.
    """
    payments = valid_payments(open_sources(spark, source_dir).read("bonus_outbox"))
    return estimates.estimate_frequent_products(payments, min_share)
