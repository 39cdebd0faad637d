"""Rank history for loyalty accounts."""

from pyspark.sql import DataFrame

from larder.decoding.accounts import RANK_EVENT, get_valid_account_events
from larder.functions.expressions import alias_expressions
from larder.operators.intervals import build_validity_intervals
from larder.operators.joins import lookup
from larder.storage.table import TableSpec

RANK_HISTORY = TableSpec(
    "history/user_ranks",
    {
        "user_id": "bigint",
        "active_from": "timestamp_ntz",
        "active_to": "timestamp_ntz",
        "rank_id": "bigint",
        "rank_name": "string",
        "bonus_percent": "decimal(19,5)",
    },
    key=("user_id", "active_from"),
)


def build_rank_intervals(outbox: DataFrame, ranks: DataFrame) -> DataFrame:
    """Build each account's rank validity intervals, with name and bonus percent for known ranks."""
    grouped_events = get_valid_account_events(outbox, RANK_EVENT).groupBy(
        "user_id", "event_ts"
    )
    rank_versions = grouped_events.agg(
        *alias_expressions(rank_id="max_by(rank_id, event_id)")
    )
    intervals = build_validity_intervals(
        rank_versions, ["user_id"], "event_ts", ["rank_id"]
    )
    rank_attributes = ranks.selectExpr(
        "id AS rank_id", "name AS rank_name", "bonus_percent"
    )
    return lookup(intervals, rank_attributes, ["rank_id"]).selectExpr(
        *RANK_HISTORY.columns
    )
