"""Delivery facts: one row per delivery, taken from its earliest loadable record."""

from pyspark.sql import DataFrame

from larder.decoding.deliveries import decode_deliveries
from larder.functions.expressions import first_matching_label
from larder.functions.money import overflows
from larder.functions.times import (
    truncate_to_second,
    truncate_to_month,
    is_outside_calendar,
)
from larder.operators.merge import incoming_is_earlier, upsert
from larder.operators.repeats import deduplicate_by_key
from larder.operators.versions import first_per_key
from larder.star.parents import ParentLookup, store_or_defer, build_pending_spec
from larder.star.tables import (
    DELIVERY_AMOUNT,
    DIM_COURIERS,
    DIM_TIMESTAMPS,
    FCT_DELIVERIES,
    TIMESTAMP_TYPE,
    AFFECTED_MONTHS,
)
from larder.storage.warehouse import Warehouse

_RULES = {
    "year_range": is_outside_calendar("delivery_ts"),
    "order_sum_range": overflows("order_sum", DELIVERY_AMOUNT),
    "tip_sum_range": overflows("tip_sum", DELIVERY_AMOUNT),
}

_PARENTS = (
    ParentLookup("courier", DIM_COURIERS, "courier_id"),
    ParentLookup("timestamp", DIM_TIMESTAMPS, "delivery_ts"),
)

PENDING_DELIVERIES = build_pending_spec(
    FCT_DELIVERIES,
    {
        "load_seq": "bigint",
        "delivery_id": "string",
        "order_id": "string",
        "courier_id": "string",
        "address": "string",
        "delivery_ts": TIMESTAMP_TYPE,
        "rate": "double",
        "order_sum": DELIVERY_AMOUNT,
        "tip_sum": DELIVERY_AMOUNT,
    },
    "load_seq",
)


def checked_deliveries(delivery_records: DataFrame, *carried: str) -> DataFrame:
    """Cast delivery records to the fact table's types, with any rejection reason in ``problem``."""
    return decode_deliveries(delivery_records, *carried).selectExpr(
        "load_seq",
        *carried,
        "delivery_id",
        "order_id",
        "courier_id",
        "address",
        f"{truncate_to_second('delivery_ts')} AS delivery_ts",
        "CAST(rate AS double) AS rate",
        f"try_cast(order_sum AS {DELIVERY_AMOUNT}) AS order_sum",
        f"try_cast(tip_sum AS {DELIVERY_AMOUNT}) AS tip_sum",
        "sent",
        f"coalesce(problem, {first_matching_label(_RULES)}) AS problem",
    )


def _deduplicate_deliveries(records: DataFrame) -> DataFrame:
    return first_per_key(records, ["delivery_id"], ["load_seq"])


def _with_month(records: DataFrame) -> DataFrame:
    return records.selectExpr(
        "*", f"{truncate_to_month('delivery_ts')} AS delivery_month"
    )


def get_first_delivery_records(records: DataFrame) -> DataFrame:
    """Return each delivery's earliest record with its month, ignoring later ratings and tips."""
    return _with_month(_deduplicate_deliveries(records))


def _store_deliveries(warehouse: Warehouse, resolved: DataFrame) -> None:
    fact_table = warehouse.table(FCT_DELIVERIES)
    affected_months = warehouse.table(AFFECTED_MONTHS)
    deduplicated = deduplicate_by_key(
        resolved, ["delivery_id"], _deduplicate_deliveries
    )
    upsert(
        fact_table,
        _with_month(deduplicated),
        when=incoming_is_earlier("load_seq"),
        touched=affected_months,
    )


def merge_deliveries(warehouse: Warehouse, records: DataFrame) -> None:
    """Insert new deliveries, deferring valid records whose courier isn't loaded yet.

    An existing row is overwritten only by an earlier record that was deferred or out of order.
    """
    store_or_defer(warehouse, records, PENDING_DELIVERIES, _PARENTS, _store_deliveries)
