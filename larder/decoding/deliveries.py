"""Decode courier and delivery records from the courier service."""

from pyspark.sql import DataFrame

from larder.functions.expressions import first_matching_label, struct_of
from larder.functions.payloads import with_column_evaluated_once, with_parsed_json
from larder.functions.text import parse_amount, parse_integer, parse_timestamp
from larder.sources.catalog import DELIVERY_FIELDS

_REQUIRED_FIELDS = (
    "delivery_id",
    "order_id",
    "courier_id",
    "address",
    "delivery_ts",
    "rate",
)
_OPTIONAL_FIELDS = ("order_sum", "tip_sum")


def decode_couriers(records: DataFrame) -> DataFrame:
    """Extract ``courier_id`` and ``courier_name`` from each courier record's payload."""
    return with_parsed_json(
        records, "payload", {"_id": "string", "name": "string"}
    ).selectExpr(
        "load_seq",
        "fetched_at",
        "payload",
        "doc IS NOT NULL AS is_object",
        "doc._id AS courier_id",
        "doc.name AS courier_name",
    )


def decode_deliveries(records: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Return typed delivery fields, their raw values in ``sent``, and any ``passthrough_columns``.

    ``problem`` names the first invalid field. The two amounts are optional but must parse if set.
    """
    typed_struct = struct_of(
        [
            f"{parse_timestamp('delivery_ts')} AS delivery_ts",
            f"{parse_integer('rate', 'int')} AS rate",
            f"{parse_integer('order_sum', 'int')} AS order_sum",
            f"{parse_amount('tip_sum')} AS tip_sum",
        ]
    )
    reject_reason = first_matching_label(
        {name: f"{name} IS NULL" for name in _REQUIRED_FIELDS}
        | {
            name: f"{name} IS NULL AND sent.{name} IS NOT NULL"
            for name in _OPTIONAL_FIELDS
        }
    )
    return (
        with_column_evaluated_once(records, "typed", typed_struct)
        .selectExpr(
            "load_seq",
            *passthrough_columns,
            "delivery_id",
            "order_id",
            f"{parse_timestamp('order_ts')} AS order_ts",
            "courier_id",
            "address",
            "typed.*",
            f"{struct_of(DELIVERY_FIELDS)} AS sent",
        )
        .selectExpr("*", f"{reject_reason} AS problem")
    )
