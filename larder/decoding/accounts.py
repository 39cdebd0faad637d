"""Decode rank and balance events for the bonus system's loyalty accounts."""

from pyspark.sql import DataFrame

from larder.functions.money import MONEY
from larder.functions.payloads import with_parsed_json
from larder.operators.parallelism import repartition_if_small

RANK_EVENT = "user_rank"
BALANCE_EVENT = "user_balance"

_RANK_FIELDS = {"rank_id": "bigint", "rank_name": "string", "rank_award": MONEY}
_FIELDS = {"user_id": "bigint", **_RANK_FIELDS, "balance": MONEY}


def decode_account_events(outbox: DataFrame, *event_types: str) -> DataFrame:
    """Return one typed row per event of the given types (default: rank and balance).

    Columns that belong to the other event type are null. An unparseable field becomes null without
    affecting the other fields, and sets ``valid`` to false.
    """
    event_types_sql = ", ".join(
        f"'{name}'" for name in event_types or (RANK_EVENT, BALANCE_EVENT)
    )
    events = with_parsed_json(
        repartition_if_small(outbox.where(f"event_type IN ({event_types_sql})")),
        "event_value",
        _FIELDS,
    )
    is_rank = f"event_type = '{RANK_EVENT}'"
    typed_events = events.selectExpr(
        "id AS event_id",
        "event_type",
        "event_ts",
        "doc.user_id",
        *(f"if({is_rank}, doc.{name}, NULL) AS {name}" for name in _RANK_FIELDS),
        f"if({is_rank}, NULL, doc.balance) AS balance",
    )
    has_rank = " AND ".join(f"{name} IS NOT NULL" for name in _RANK_FIELDS)
    is_valid = f"user_id IS NOT NULL AND ({has_rank} OR balance IS NOT NULL)"
    return typed_events.selectExpr("*", f"{is_valid} AS valid")


def get_valid_account_events(outbox: DataFrame, *event_types: str) -> DataFrame:
    """Return events of the given types (default: rank and balance) with all required fields."""
    return decode_account_events(outbox, *event_types).where("valid")
