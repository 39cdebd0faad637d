"""Courier ledgers: deliveries, ratings, pay and tips per courier and month."""

from datetime import date

from pyspark.sql import DataFrame

from larder.functions.expressions import literal, alias_expressions
from larder.functions.money import MONEY, round_to_cents
from larder.functions.times import previous_month
from larder.marts.mart import Mart
from larder.marts.pay import CODED, DOCUMENTED, PayScheme
from larder.marts.settlement import PROCESSING_FEE
from larder.operators.joins import lookup, union_all
from larder.operators.merge import scope_where, within
from larder.operators.versions import last_per_key
from larder.star.tables import FCT_DELIVERIES, AFFECTED_MONTHS
from larder.star.views import Star, StoredStar
from larder.storage.scratch import materialize, scratch_scope
from larder.storage.table import Table, TableSpec
from larder.storage.warehouse import Warehouse

MEASURES = {
    "orders_count": "int",
    "orders_total_sum": MONEY,
    "rate_avg": MONEY,
    "order_processing_fee": MONEY,
    "courier_order_sum": MONEY,
    "courier_tips_sum": MONEY,
    "courier_reward_sum": MONEY,
}

# Sum as decimals: floating-point error can make the average round to the wrong hundredth.
RATE_SUM = "sum(CAST(rate AS decimal(12,2)))"


def _define_ledger_mart(name: str) -> Mart:
    period_columns = {"settlement_year": "int", "settlement_month": "int"}
    spec = TableSpec(
        f"marts/{name}",
        {
            "courier_id": "string",
            "courier_name": "string",
            **period_columns,
            **MEASURES,
        },
        key=("courier_id", *period_columns),
        partition_by=tuple(period_columns),
        fixed_partitions=True,
    )
    return Mart(spec, payee_name="courier_name", measures=tuple(MEASURES))


# One monthly payout ledger per scheme, plus a ledger that keeps all historical months up to date.
PAYOUTS = {
    CODED: _define_ledger_mart("courier_ledger"),
    DOCUMENTED: _define_ledger_mart("courier_ledger_documented"),
}
MONTHLY_LEDGER = _define_ledger_mart("courier_ledger_monthly")


def additive_aggregates(scheme: PayScheme) -> dict[str, str]:
    """Return the SQL delivery aggregates used to compute a payout. All are safe to roll up."""
    return {
        "orders_count": "count(*)",
        "stars": RATE_SUM,
        "delivered": "coalesce(sum(order_sum), 0)",
        "pay": f"sum({scheme.pay})",
        "tips": "coalesce(sum(tip_sum), 0)",
    }


def build_ledger(
    deliveries: DataFrame,
    couriers: DataFrame,
    scheme: PayScheme = CODED,
    *,
    pooled: bool = False,
) -> DataFrame:
    """Aggregate deliveries into one row per courier and month, before validation.

    If ``pooled``, return one row per courier across all deliveries, dated by the latest month.
    """
    totals = deliveries.groupBy(
        "courier_id", *([] if pooled else ["delivery_month"])
    ).agg(
        *alias_expressions(period="max(delivery_month)", **additive_aggregates(scheme))
    )
    return compute_rounded_payouts(lookup(totals, couriers, ["courier_id"]), scheme)


def compute_rounded_payouts(
    totals: DataFrame, scheme: PayScheme, *extra_columns: str
) -> DataFrame:
    """Build ledger rows from ``additive_aggregates`` per courier and ``period``, rounding once."""
    return totals.selectExpr(
        *extra_columns,
        "courier_id",
        "courier_name",
        "year(period) AS settlement_year",
        "month(period) AS settlement_month",
        "orders_count",
        f"{round_to_cents('delivered')} AS orders_total_sum",
        f"{round_to_cents('stars / orders_count')} AS rate_avg",
        f"{round_to_cents(f'delivered * {PROCESSING_FEE}')} AS order_processing_fee",
        f"{round_to_cents('pay')} AS courier_order_sum",
        f"{round_to_cents('tips')} AS courier_tips_sum",
        f"{round_to_cents(scheme.reward('pay', 'tips'))} AS courier_reward_sum",
    )


def build_monthly_ledger(star: Star) -> DataFrame:
    """Build the valid monthly ledger rows from the star schema without writing them."""
    return MONTHLY_LEDGER.accepted(build_ledger(star.deliveries(), star.couriers()))


def _payout_period_condition(
    month: date, scheme: PayScheme, year_expr: str, month_expr: str
) -> str:
    same_month = f"{month_expr} = {month.month}"
    return (
        same_month
        if scheme.pools_years
        else f"{same_month} AND {year_expr} = {month.year}"
    )


def compute_previous_month_payouts(
    star: Star, as_of: date, scheme: PayScheme
) -> DataFrame:
    """Compute courier payouts for the month before ``as_of``, with any quarantine ``reason``."""
    month = previous_month(as_of)
    period_filter = _payout_period_condition(
        month, scheme, "year(delivery_month)", "month(delivery_month)"
    )
    ledger = build_ledger(
        star.deliveries().where(period_filter), star.couriers(), scheme, pooled=True
    )
    return PAYOUTS[scheme].checked(ledger)


@scratch_scope()
def pay_last_month(
    warehouse: Warehouse, star: Star, as_of: date, scheme: PayScheme
) -> None:
    """Recompute and overwrite the month before ``as_of`` in the scheme's ledger.

    A courier's payout is deleted if all their deliveries were reassigned. Other months are left
    unchanged, as are pooled payouts from earlier years that a courier's new payout includes.
    """
    payouts = materialize(compute_previous_month_payouts(star, as_of, scheme))
    period_filter = _payout_period_condition(
        previous_month(as_of), scheme, "settlement_year", "settlement_month"
    )

    def get_rows_to_replace(table: Table) -> DataFrame:
        payout_years = payouts.selectExpr("courier_id", "settlement_year AS paid_year")
        existing = lookup(
            table.located().where(period_filter), payout_years, ["courier_id"]
        )
        return existing.where("(settlement_year < paid_year) IS NOT TRUE")

    PAYOUTS[scheme].store(warehouse, payouts, get_rows_to_replace)


def read_previous_month_payouts(
    warehouse: Warehouse, as_of: date, scheme: PayScheme
) -> DataFrame:
    """Read each courier's stored payout for the month before ``as_of``.

    When years are pooled, a courier's latest row supersedes earlier ones, even if quarantined.
    """
    mart = PAYOUTS[scheme]
    period_filter = _payout_period_condition(
        previous_month(as_of), scheme, "settlement_year", "settlement_month"
    )
    payouts = warehouse.read(mart.table).where(period_filter)
    if not scheme.pools_years:
        return payouts
    quarantined = (
        warehouse.read(mart.quarantine)
        .where(period_filter)
        .selectExpr(*mart.table.key, "reason")
    )
    latest = last_per_key(
        union_all([payouts, quarantined]), ["courier_id"], ["settlement_year"]
    )
    return latest.where("reason IS NULL").drop("reason")


def update_payouts(warehouse: Warehouse, as_of: date) -> None:
    """Refresh payouts for the month before ``as_of`` from the stored star schema, if stale."""
    workflow = PAYOUTS[CODED].table.name
    new_cursor = {
        "month": previous_month(as_of).isoformat(),
        **warehouse.versions(FCT_DELIVERIES),
    }
    if warehouse.cursors.get(workflow) != new_cursor:
        pay_last_month(warehouse, StoredStar(warehouse), as_of, CODED)
        warehouse.cursors.save(workflow, **new_cursor)


def rebuild_months(warehouse: Warehouse, star: Star, month: date | None = None) -> None:
    """Rebuild one month of the monthly ledger, or all months if ``month`` is omitted."""
    deliveries = star.deliveries()
    scope = Table.located
    if month:
        deliveries = deliveries.where(
            f"delivery_month = {literal(month.replace(day=1))}"
        )
        scope = scope_where(
            f"settlement_year = {month.year} AND settlement_month = {month.month}"
        )
    MONTHLY_LEDGER.publish(warehouse, build_ledger(deliveries, star.couriers()), scope)


@scratch_scope()
def update_monthly_ledger(warehouse: Warehouse) -> None:
    """Incrementally update the (courier, month) rows whose stored deliveries changed.

    Each row is recomputed from its deliveries, so rounding errors never accumulate.
    """
    workflow = MONTHLY_LEDGER.table.name
    star = StoredStar(warehouse)
    cursor = warehouse.cursors.get(workflow)
    versions = warehouse.versions(FCT_DELIVERIES, AFFECTED_MONTHS)
    if cursor == versions:
        return
    if not cursor.get(FCT_DELIVERIES.name):
        rebuild_months(warehouse, star)
    else:
        fact_table = warehouse.table(FCT_DELIVERIES)
        change_log = warehouse.table(AFFECTED_MONTHS)
        affected_months = materialize(
            change_log.changed_since(cursor[AFFECTED_MONTHS.name]).distinct()
        )
        ledger_months = affected_months.selectExpr(
            "courier_id",
            "year(delivery_month) AS settlement_year",
            "month(delivery_month) AS settlement_month",
        )
        ledger = build_ledger(within(affected_months)(fact_table), star.couriers())
        MONTHLY_LEDGER.publish(warehouse, ledger, within(ledger_months))
    warehouse.cursors.save(workflow, **versions)
