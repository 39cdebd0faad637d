"""Monthly courier paydays, with corrections to earlier months so that each delivery is paid once.

For each courier and completed month, a payday transfers the amount due on the records fetched so
far, minus earlier transfers. All pending paydays are computed in one pass: a delivery record is
effective from the first payday on which both it and its courier are available, until a record of
that delivery with a lower ``load_seq`` supersedes it. A payday is keyed by its month's first day.
"""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame

from larder.functions.expressions import literal, alias_expressions
from larder.functions.money import MONEY
from larder.functions.times import FIRST_YEAR, truncate_to_month
from larder.marts.ledger import (
    MONTHLY_LEDGER,
    additive_aggregates,
    compute_rounded_payouts,
)
from larder.marts.pay import CODED
from larder.operators.batching import get_high_water_mark
from larder.operators.joins import lookup
from larder.operators.versions import first_per_key
from larder.sources.catalog import Sources
from larder.star.couriers import checked_couriers
from larder.star.deliveries import checked_deliveries
from larder.storage.scratch import materialize, scratch_scope
from larder.storage.table import TableSpec
from larder.storage.warehouse import Warehouse

# Payday is at 09:00 on the 10th, starting in the second month of business.
PAYDAY_OFFSET = timedelta(days=9, hours=9)
_BEFORE_FIRST_PAYDAY = date(FIRST_YEAR, 1, 1)

TRANSFERS = TableSpec(
    "marts/courier_transfers",
    {
        "pay_date": "date",
        "courier_id": "string",
        "settlement_month": "date",
        "kind": "string",
        **dict.fromkeys(("due_sum", "paid_before", "transfer_sum"), MONEY),
    },
    key=("pay_date", "courier_id", "settlement_month"),
)


def _seen(checked_df: DataFrame, first_payday: str, last_payday: str) -> DataFrame:
    """Return valid records with ``since``, the first pending payday on which each is available."""
    shifted_fetch_ts = (
        f"fetched_at - INTERVAL '{PAYDAY_OFFSET.total_seconds():.0f}.000001' SECOND"
    )
    since_expr = f"greatest(add_months({truncate_to_month(shifted_fetch_ts)}, 1), {first_payday}) AS since"
    return (
        checked_df.where("problem IS NULL")
        .selectExpr("*", since_expr)
        .where(f"since <= {last_payday}")
    )


def _get_effective_records(
    records: DataFrame, couriers: DataFrame, last_payday: str
) -> DataFrame:
    """Return delivery records with their effective payday range, ``since`` to ``through``.

    A record is effective while it has the lowest ``load_seq`` available for its delivery.
    """
    courier_first_paydays = couriers.groupBy("courier_id").agg(
        *alias_expressions(known="min(payday)")
    )
    matched_records = lookup(
        records, courier_first_paydays, ["courier_id"], "inner"
    ).selectExpr(
        *("delivery_id", "load_seq", "courier_id", "rate", "order_sum", "tip_sum"),
        f"{truncate_to_month('delivery_ts')} AS period",
        "greatest(since, known) AS since",
    )
    # Deduplicate first, so at most one record per delivery and payday enters the window.
    window_spec = "PARTITION BY delivery_id ORDER BY load_seq"
    superseded_on = f"min(since) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    return first_per_key(
        matched_records, ["delivery_id", "since"], ["load_seq"]
    ).selectExpr(
        "*", f"coalesce(add_months({superseded_on}, -1), {last_payday}) AS through"
    )


def _compute_amounts_due(
    sources: Sources, first_payday: str, last_payday: str
) -> DataFrame:
    """Compute the ledger ``reward`` per courier and completed ``period`` as of each ``payday``."""
    couriers = materialize(
        _seen(
            checked_couriers(sources.read("courier_records")), first_payday, last_payday
        )
        .selectExpr(
            "*", f"explode(sequence(since, {last_payday}, INTERVAL 1 MONTH)) AS payday"
        )
        .groupBy("courier_id", "payday")
        .agg(*alias_expressions(courier_name="min_by(courier_name, load_seq)"))
    )
    records = _seen(
        checked_deliveries(sources.read("delivery_records"), "fetched_at"),
        first_payday,
        last_payday,
    )
    payable_from = "greatest(since, add_months(period, 1))"
    measures = additive_aggregates(CODED)
    totals = (
        _get_effective_records(records, couriers, last_payday)
        .groupBy("courier_id", "period", "since", "through")
        .agg(*alias_expressions(**measures))
        .where(f"{payable_from} <= through")
        .selectExpr(
            "*",
            f"explode(sequence({payable_from}, through, INTERVAL 1 MONTH)) AS payday",
        )
        .groupBy("payday", "courier_id", "period")
        .agg(*alias_expressions(**{name: f"sum({name})" for name in measures}))
    )
    with_names = lookup(totals, couriers, ["courier_id", "payday"])
    checked_df = MONTHLY_LEDGER.checked(
        compute_rounded_payouts(with_names, CODED, "payday", "period")
    )
    return checked_df.where("reason IS NULL").withColumnRenamed(
        "courier_reward_sum", "reward"
    )


def _compute_transfers(
    amounts_due: DataFrame,
    prior_transfers: DataFrame,
    first_payday: str,
    last_payday: str,
) -> DataFrame:
    """Compute each payday's transfers as the amount due minus the amount already paid.

    The amount due on one payday counts as paid on the next. ``prior_transfers`` provides the
    opening balance for the first payday.
    """
    balances = amounts_due.selectExpr(
        "courier_id",
        "period AS settlement_month",
        "stack(2, payday, reward, NULL, add_months(payday, 1), NULL, reward)"
        " AS (payday, due, paid)",
    ).union(
        prior_transfers.selectExpr(
            "courier_id", "settlement_month", first_payday, "NULL", "transfer_sum"
        )
    )
    return (
        balances.groupBy("payday", "courier_id", "settlement_month")
        .agg(
            *alias_expressions(
                due_sum="coalesce(sum(due), 0)", paid_before="coalesce(sum(paid), 0)"
            )
        )
        .where(f"payday <= {last_payday} AND due_sum <> paid_before")
        .selectExpr(
            "*",
            f"payday + {PAYDAY_OFFSET.days} AS pay_date",
            "if(payday = add_months(settlement_month, 1), 'regular', 'correction') AS kind",
            "due_sum - paid_before AS transfer_sum",
        )
    )


@scratch_scope()
def run_paydays(warehouse: Warehouse, sources: Sources, as_of: datetime) -> None:
    """Append the transfers for all pending paydays up to ``as_of`` to the transfers table."""
    transfers = warehouse.table(TRANSFERS)
    cursor_payday = warehouse.cursors.get(TRANSFERS.name).get(
        "paid", _BEFORE_FIRST_PAYDAY.isoformat()
    )
    high_water_mark = (
        get_high_water_mark(transfers.read(), truncate_to_month("pay_date"))
        or _BEFORE_FIRST_PAYDAY
    )
    paid_through = max(date.fromisoformat(cursor_payday), high_water_mark)
    due_through = (as_of - PAYDAY_OFFSET).date().replace(day=1)
    if due_through > paid_through:
        first_payday = f"add_months({literal(paid_through)}, 1)"
        last_payday = literal(due_through)
        transfers.append(
            _compute_transfers(
                _compute_amounts_due(sources, first_payday, last_payday),
                transfers.read(),
                first_payday,
                last_payday,
            )
        )
        warehouse.cursors.save(TRANSFERS.name, paid=due_through.isoformat())
