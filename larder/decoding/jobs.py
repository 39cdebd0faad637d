"""Jobs that produce typed or canonical views of raw payloads."""

from pyspark.sql import DataFrame, SparkSession

from larder.decoding.accounts import decode_account_events
from larder.decoding.deliveries import decode_deliveries
from larder.decoding.documents import explode_menu_entries
from larder.decoding.payments import (
    LINE_ITEM_FIELDS,
    decode_payments,
    explode_payment_lines,
)
from larder.functions.canonical import with_canonical
from larder.functions.expressions import alias_expressions
from larder.operators.joins import lookup
from larder.operators.parallelism import repartition_if_small
from larder.staging.landing import open_sources
from larder.storage.scratch import materialize
from larder.storage.warehouse import Warehouse

PAYMENTS_LOAD = "staging/payments"


def project_deliveries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parse each delivery record into typed columns and report its first invalid field."""
    records = open_sources(spark, source_dir).read("delivery_records")
    return decode_deliveries(records).drop("sent").distinct()


def decode_bonus_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Decode the outbox's rank and balance events and flag those with all required fields."""
    return decode_account_events(
        open_sources(spark, source_dir).read("bonus_outbox")
    ).distinct()


def explode_payments(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Flatten valid payment events to one row per line item and store invalid ones as rejects."""
    payments = materialize(
        decode_payments(open_sources(spark, source_dir).read("bonus_outbox"))
    )
    Warehouse(spark, warehouse_dir).reject(PAYMENTS_LOAD, payments, "event_id")
    lines = explode_payment_lines(payments.where("problem IS NULL"))
    return lines.selectExpr(
        "event_id",
        "position",
        "event_ts",
        "user_id",
        "order_id",
        "order_date",
        *LINE_ITEM_FIELDS,
    ).distinct()


def explode_menu(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flatten every menu version to one row per entry, including invalid entries."""
    return explode_menu_entries(
        open_sources(spark, source_dir).read("restaurant_docs").distinct()
    )


def canonicalize_payloads(spark: SparkSession, source_dir: str) -> DataFrame:
    """Canonicalize event payloads and link each event to the first with the same type and payload.

    If ``first_event_id`` differs from ``event_id``, the event is a duplicate resent under a new id.
    Payloads are grouped by SHA-256 digest, so their text is shuffled only once.
    """
    outbox = repartition_if_small(open_sources(spark, source_dir).read("bonus_outbox"))
    hash_input = "concat(length(event_type), ':', event_type, canonical)"
    events = materialize(
        with_canonical(outbox, "event_value", "canonical")
        .where("canonical IS NOT NULL")
        .selectExpr(
            "id AS event_id", "canonical", f"unhex(sha2({hash_input}, 256)) AS digest"
        )
    )
    event_digests = events.select("event_id", "digest")
    duplicate_digests = (
        event_digests.groupBy("digest")
        .agg(
            *alias_expressions(
                first_event_id="min(event_id)", last_event_id="max(event_id)"
            )
        )
        .where("first_event_id < last_event_id")
    )
    duplicate_events = lookup(
        event_digests, duplicate_digests, ["digest"], "inner"
    ).select("event_id", "first_event_id")
    payloads = events.select("event_id", "canonical").dropDuplicates(["event_id"])
    return payloads.join(
        duplicate_events.dropDuplicates(["event_id"]), "event_id", "left"
    ).selectExpr(
        "event_id", "canonical", "coalesce(first_event_id, event_id) AS first_event_id"
    )
