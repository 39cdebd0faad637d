"""Decode bonus system payment events: an order's line items and the points spent and earned."""

from pyspark.sql import DataFrame

from larder.functions.expressions import first_matching_label
from larder.functions.money import MONEY
from larder.functions.payloads import with_column_evaluated_once, with_parsed_json
from larder.functions.text import parse_timestamp_seconds
from larder.operators.parallelism import repartition_if_small
from larder.operators.versions import last_per_key

PAYMENT_EVENT = "bonus_transaction"

LINE_ITEM_FIELDS = {
    "product_id": "string",
    "product_name": "string",
    "price": MONEY,
    "quantity": "int",
    "product_cost": MONEY,
    "bonus_payment": MONEY,
    "bonus_grant": MONEY,
}

_FIELDS = {
    "user_id": "bigint",
    "order_id": "string",
    "order_date": "string",
    "product_payments": [LINE_ITEM_FIELDS],
}


def decode_payments(outbox: DataFrame) -> DataFrame:
    """Return one row per payment event, with its typed line items in ``lines``.

    For an invalid event, ``problem`` names the first invalid field and ``payload`` holds the raw
    text. Any incomplete or negative line invalidates its event; an empty list of lines is valid.
    """
    events = repartition_if_small(outbox.where(f"event_type = '{PAYMENT_EVENT}'"))
    typed_events = with_parsed_json(events, "event_value", _FIELDS).selectExpr(
        "id AS event_id",
        "event_ts",
        "doc.user_id",
        "doc.order_id",
        f"{parse_timestamp_seconds('doc.order_date')} AS order_date",
        "doc.product_payments AS lines",
        "doc IS NOT NULL AS is_object",
        "event_value",
    )
    is_valid_line = " AND ".join(
        f"line.{name} IS NOT NULL" if field_type == "string" else f"line.{name} >= 0"
        for name, field_type in LINE_ITEM_FIELDS.items()
    )
    reject_reason = first_matching_label(
        {
            "not_an_object": "NOT is_object",
            **{
                name: f"{name} IS NULL"
                for name in ("user_id", "order_id", "order_date")
            },
            "product_payments": "lines IS NULL",
            "line": f"forall(lines, line -> {is_valid_line}) IS NOT TRUE",
        }
    )
    return with_column_evaluated_once(
        typed_events, "problem", reject_reason
    ).selectExpr(
        "* EXCEPT (is_object, event_value)",
        "if(problem IS NULL, NULL, event_value) AS payload",
    )


def valid_payments(outbox: DataFrame) -> DataFrame:
    """Return the payment events that pass validation."""
    return decode_payments(outbox).where("problem IS NULL").drop("problem", "payload")


def explode_payment_lines(payments: DataFrame) -> DataFrame:
    """Return one row per line item, with its event's columns and its 1-based ``position``."""
    return payments.selectExpr(
        "* EXCEPT (lines)", "posexplode(lines) AS (index, line)"
    ).selectExpr("* EXCEPT (index, line)", "index + 1 AS position", "line.*")


def get_latest_payment_lines(outbox: DataFrame, *columns: str) -> DataFrame:
    """Return the given columns of the latest line item for each order and product."""
    key_columns = ["order_id", "product_id"]
    order_by = ["event_id", "position"]
    lines = explode_payment_lines(valid_payments(outbox))
    return last_per_key(
        lines.selectExpr(*key_columns, *order_by, *columns), key_columns, order_by
    ).drop(*order_by)


def sum_over_lines(amount: str) -> str:
    """Build SQL that sums ``amount``, an expression on ``line``, over an event's ``lines``."""
    sum_type = "decimal(24,2)"
    return f"aggregate(lines, CAST(0 AS {sum_type}), (sum, line) -> CAST(sum + {amount} AS {sum_type}))"
