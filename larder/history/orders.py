"""Surrogate keys, latest state and status transitions for orders of any status."""

from pyspark.sql import DataFrame

from larder.decoding.documents import ORDER_FIELDS, flatten_orders
from larder.functions.expressions import first_matching_label, alias_expressions
from larder.functions.times import truncate_to_month, seconds_between
from larder.operators.merge import (
    change_condition,
    insert_missing,
    incoming_is_later,
    join_old_and_new,
    upsert,
)
from larder.operators.ordered import order_within_key, lag_value
from larder.operators.versions import last_per_key
from larder.storage.table import Table, TableSpec

ORDER_IDS = TableSpec(
    "history/order_numbers",
    {"order_key": "string", "id": "bigint", "first_load_seq": "bigint"},
    key=("order_key",),
    surrogate=True,
)

_STATE_COLUMNS = {
    "order_key": "string",
    "load_seq": "bigint",
    "update_ts": "timestamp_ntz",
    "order_date": "timestamp_ntz",
    "final_status": "string",
    "restaurant_id": "string",
    "user_id": "string",
}

# Latest version of each order: by arrival (LAST_WRITTEN_ORDERS) or by update_ts (CURRENT_ORDERS).
LAST_WRITTEN_ORDERS = TableSpec(
    "history/last_written_orders",
    {"id": "bigint", **_STATE_COLUMNS},
    key=("order_key",),
    monthly_by="order_date",
    surrogate=True,
)
CURRENT_ORDERS = TableSpec(
    "history/current_orders",
    _STATE_COLUMNS,
    key=("order_key",),
    monthly_by="order_date",
)


def assign_order_ids(target: Table, order_docs: DataFrame) -> None:
    """Assign gapless, sequential surrogate keys to new orders, ordered by first arrival."""
    first_arrivals = order_docs.groupBy(*alias_expressions(order_key="_id")).agg(
        *alias_expressions(first_load_seq="min(load_seq)")
    )
    insert_missing(target, first_arrivals, number_by=["first_load_seq"])


def upsert_last_written_orders(target: Table, order_docs: DataFrame) -> None:
    """Upsert the last version of each order to arrive in a batch, regardless of ``update_ts``.

    Incoming nulls also overwrite stored values.
    """
    upsert(
        target, last_per_key(flatten_orders(order_docs), ["order_key"], ["load_seq"])
    )


def merge_current_orders(target: Table, order_docs: DataFrame) -> None:
    """Keep each order's latest version by ``update_ts``, even if versions arrive out of order."""
    order_by = ("update_ts", "load_seq")
    upsert(
        target,
        last_per_key(flatten_orders(order_docs), ["order_key"], order_by),
        when=incoming_is_later(*order_by),
    )


def classify_merge_actions(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the post-merge orders, each labeled with the merge ``action`` applied to it."""
    action = first_matching_label(
        {
            "inserted": "old._present IS NULL",
            "untouched": "new.load_seq = old.load_seq",
            "updated": change_condition(ORDER_FIELDS),
            "unchanged": "true",
        }
    )
    return join_old_and_new(before, after, ["order_key"], "left").selectExpr(
        *(f"new.{name}" for name in ("id", "order_key", *ORDER_FIELDS)),
        f"{action} AS action",
    )


def aggregate_status_transitions(order_docs: DataFrame) -> DataFrame:
    """Aggregate transition counts and time spent in the prior status by month and status pair."""
    versions = order_docs.where("final_status IS NOT NULL").selectExpr(
        "_id", "update_ts", "load_seq", "final_status AS to_status"
    )
    transitions = (
        order_within_key(versions.distinct(), ["_id"], ["update_ts", "load_seq"])
        .annotate(from_status=lag_value("to_status"))
        .where("NOT (from_status <=> to_status)")
        .annotate(entered=lag_value("update_ts"))
        .rows.where("from_status IS NOT NULL")
    )
    seconds_in_status = seconds_between("entered", "update_ts")
    month = alias_expressions(transition_month=truncate_to_month("update_ts"))
    return transitions.groupBy(*month, "from_status", "to_status").agg(
        *alias_expressions(
            transitions="count(*)",
            total_seconds=f"sum({seconds_in_status})",
            max_seconds=f"max({seconds_in_status})",
        )
    )
