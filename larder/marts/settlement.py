"""Daily settlement: each restaurant's sales, minus the platform fee and redeemed bonus points."""

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame

from larder.functions.expressions import literal, alias_expressions
from larder.functions.money import MONEY, round_to_cents
from larder.functions.times import truncate_to_month
from larder.marts.mart import Mart
from larder.operators.joins import lookup
from larder.operators.merge import scope_where, within
from larder.star.tables import DIM_ORDERS, FCT_PRODUCT_SALES, AFFECTED_DAYS
from larder.star.views import IS_CLOSED, Star, StoredStar, with_sales_totals
from larder.storage.scratch import materialize, scratch_scope
from larder.storage.table import TableSpec
from larder.storage.warehouse import Warehouse

# The platform's share of an order's value.
PROCESSING_FEE = Decimal("0.25")

MEASURES = {
    "orders_count": "int",
    "orders_total_sum": MONEY,
    "orders_bonus_payment_sum": MONEY,
    "orders_bonus_granted_sum": MONEY,
    "order_processing_fee": MONEY,
    "restaurant_reward_sum": MONEY,
}

SETTLEMENT = Mart(
    TableSpec(
        "marts/settlement_report",
        {
            "restaurant_id": "string",
            "restaurant_name": "string",
            "settlement_date": "date",
            **MEASURES,
            "settlement_month": "date",
        },
        key=("restaurant_id", "settlement_date"),
        partition_by=("settlement_month",),
        fixed_partitions=True,
    ),
    payee_name="restaurant_name",
    measures=tuple(MEASURES),
)


def compute_daily_settlement(
    order_totals: DataFrame, restaurants: DataFrame, fee_rate: Decimal = PROCESSING_FEE
) -> DataFrame:
    """Aggregate paid, closed orders into one row per restaurant and day, before validation.

    The reward is computed from the unrounded fee, and each amount is rounded once.
    """
    daily_totals = (
        order_totals.where(f"{IS_CLOSED} AND total_sum IS NOT NULL")
        .groupBy(
            "restaurant_id",
            *alias_expressions(settlement_date="CAST(order_ts AS date)"),
        )
        .agg(
            *alias_expressions(
                orders_count="count(*)",
                sold="sum(total_sum)",
                spent="sum(bonus_payment)",
                granted="sum(bonus_grant)",
            )
        )
    )
    return lookup(daily_totals, restaurants, ["restaurant_id"]).selectExpr(
        "restaurant_id",
        "restaurant_name",
        "settlement_date",
        "orders_count",
        "sold AS orders_total_sum",
        "spent AS orders_bonus_payment_sum",
        "granted AS orders_bonus_granted_sum",
        f"{round_to_cents(f'sold * {fee_rate}')} AS order_processing_fee",
        f"{round_to_cents(f'sold * {1 - fee_rate} - spent')} AS restaurant_reward_sum",
        f"{truncate_to_month('settlement_date')} AS settlement_month",
    )


def build_settlement(star: Star) -> DataFrame:
    """Build the valid settlement rows from the star schema without writing them."""
    return SETTLEMENT.accepted(
        compute_daily_settlement(star.order_totals(), star.restaurants())
    )


def read_settlement(warehouse: Warehouse) -> DataFrame:
    """Read the settlement mart without its partition column."""
    return warehouse.read(SETTLEMENT.table).drop("settlement_month")


@scratch_scope()
def publish_settlement(
    warehouse: Warehouse, star: Star, after: date | None = None
) -> None:
    """Publish settlements for all days, or only those ``after`` a date, leaving the rest as is."""

    def build_date_filter(column: str) -> str:
        return "true" if after is None else f"CAST({column} AS date) > {literal(after)}"

    settlement = compute_daily_settlement(
        star.order_totals().where(build_date_filter("order_ts")), star.restaurants()
    )
    SETTLEMENT.publish(
        warehouse, settlement, scope_where(build_date_filter("settlement_date"))
    )


def _recompute_days(warehouse: Warehouse, affected_days: DataFrame) -> None:
    orders = within(affected_days)(warehouse.table(DIM_ORDERS)).where(IS_CLOSED)
    orders = materialize(
        orders.selectExpr(
            "id AS order_sk",
            "order_status",
            "restaurant_id",
            "order_ts",
            "booked_month",
        )
    )
    sales = warehouse.table(FCT_PRODUCT_SALES).read_near(orders, ["order_sk"])
    settlement = compute_daily_settlement(
        with_sales_totals(orders, sales, "order_sk"),
        StoredStar(warehouse).restaurants(),
    )
    mart_days = affected_days.toDF(
        "restaurant_id", "settlement_date", "settlement_month"
    )
    SETTLEMENT.publish(warehouse, settlement, within(mart_days))


@scratch_scope()
def update_settlement(warehouse: Warehouse) -> None:
    """Incrementally update the mart from the stored star schema, recomputing only changed days.

    The cursor tracks table versions rather than a date, so late-arriving cancellations and
    corrections are applied no matter how old the affected day is.
    """
    workflow = SETTLEMENT.table.name
    cursor = warehouse.cursors.get(workflow)
    versions = warehouse.versions(DIM_ORDERS, FCT_PRODUCT_SALES, AFFECTED_DAYS)
    if cursor == versions:
        return
    if cursor.get(DIM_ORDERS.name) and cursor.get(FCT_PRODUCT_SALES.name):
        affected_days = warehouse.table(AFFECTED_DAYS).changed_since(
            cursor[AFFECTED_DAYS.name]
        )
        _recompute_days(warehouse, materialize(affected_days.distinct()))
    else:
        publish_settlement(warehouse, StoredStar(warehouse))
    warehouse.cursors.save(workflow, **versions)
