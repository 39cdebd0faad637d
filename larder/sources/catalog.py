"""Catalog of source tables from the order system, the bonus system and the courier service."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from larder.functions.expressions import literal
from larder.functions.money import MONEY
from larder.storage.table import to_ddl

# Ingestion metadata added to every polled document or record.
ARRIVAL_COLUMNS = {"load_seq": "bigint", "fetched_at": "timestamp_ntz"}

# Fields of a delivery record from the courier service, all kept as raw strings.
DELIVERY_FIELDS = (
    "delivery_id",
    "order_id",
    "order_ts",
    "courier_id",
    "address",
    "delivery_ts",
    "rate",
    "order_sum",
    "tip_sum",
)

SCHEMAS = {
    "user_docs": {
        **ARRIVAL_COLUMNS,
        "_id": "string",
        "name": "string",
        "login": "string",
        "update_ts": "timestamp_ntz",
    },
    "restaurant_docs": {
        **ARRIVAL_COLUMNS,
        "_id": "string",
        "name": "string",
        "update_ts": "timestamp_ntz",
        "menu": f"array<struct<_id string, name string, price {MONEY}>>",
    },
    "order_docs": {
        **ARRIVAL_COLUMNS,
        "_id": "string",
        "order_date": "timestamp_ntz",
        "final_status": "string",
        "restaurant": "struct<id string>",
        "order_user": "struct<id string>",
        "update_ts": "timestamp_ntz",
    },
    "bonus_ranks": {
        "id": "bigint",
        "name": "string",
        "bonus_percent": "decimal(19,5)",
        "min_payment_threshold": "decimal(19,5)",
    },
    "bonus_users": {"id": "bigint", "order_user_id": "string"},
    "bonus_outbox": {
        "id": "bigint",
        "event_ts": "timestamp_ntz",
        "event_type": "string",
        "event_value": "string",
    },
    "courier_records": {**ARRIVAL_COLUMNS, "payload": "string"},
    "delivery_records": {**ARRIVAL_COLUMNS, **dict.fromkeys(DELIVERY_FIELDS, "string")},
    "workflow_cursors": {"workflow_key": "string", "workflow_settings": "string"},
}

DOCUMENT_SOURCES = ("user_docs", "restaurant_docs", "order_docs")


def get_sequence_column(source: str) -> str:
    """Return a source's arrival sequence column. Rows with the same value are duplicates."""
    return "load_seq" if "load_seq" in SCHEMAS[source] else "id"


def get_arrival_time_column(source: str) -> str | None:
    """Return a source's arrival timestamp column, if it has one."""
    return next(
        (name for name in ("fetched_at", "event_ts") if name in SCHEMAS[source]), None
    )


@dataclass(frozen=True)
class Sources:
    """Access to the source tables by name.

    ``read`` may be any function that returns a DataFrame with the declared schema, such as one
    that uses a JDBC or document-store connector.
    """

    read: Callable[[str], DataFrame]

    @classmethod
    def from_folder(cls, spark: SparkSession, source_dir: str) -> "Sources":
        """Read sources from ``<source_dir>/<name>.parquet``, each a file or a directory."""
        return cls(
            lambda name: spark.read.schema(to_ddl(SCHEMAS[name])).parquet(
                f"{source_dir}/{name}.parquet"
            )
        )

    def seen_at(self, as_of: datetime) -> "Sources":
        """Return a point-in-time view of the sources at ``as_of``.

        Each table is cut off just before its first row, in arrival order, with a later timestamp.
        """

        @cache
        def read(name: str) -> DataFrame:
            df = self.read(name)
            sequence_column = get_sequence_column(name)
            time_column = get_arrival_time_column(name)
            if time_column is None:
                return df
            later_rows = df.where(f"{time_column} > {literal(as_of)}")
            cutoff = later_rows.selectExpr(f"min({sequence_column})").first()[0]
            return (
                df
                if cutoff is None
                else df.where(f"{sequence_column} < {literal(cutoff)}")
            )

        return Sources(read)
