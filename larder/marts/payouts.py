"""Restaurant and courier payouts in a common schema of payee, period and amounts."""

from pyspark.sql import DataFrame

_SHARED_COLUMNS = ("orders_count", "orders_total_sum", "order_processing_fee")


def union_payouts(
    settlement: DataFrame, ledger: DataFrame, *extra_columns: str
) -> DataFrame:
    """Union daily restaurant settlements and monthly courier payouts.

    The ``mart`` column identifies each row's source, and ``extra_columns`` are passed through.
    """
    restaurants = settlement.selectExpr(
        "'settlement' AS mart",
        "restaurant_id AS payee_id",
        "restaurant_name AS payee_name",
        "settlement_date AS period_start",
        *_SHARED_COLUMNS,
        "restaurant_reward_sum AS reward_sum",
        *extra_columns,
    )
    couriers = ledger.selectExpr(
        "'ledger' AS mart",
        "courier_id AS payee_id",
        "courier_name AS payee_name",
        "make_date(settlement_year, settlement_month, 1) AS period_start",
        *_SHARED_COLUMNS,
        "courier_reward_sum AS reward_sum",
        *extra_columns,
    )
    return restaurants.unionByName(couriers)
