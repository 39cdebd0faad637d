"""The timestamp dimension: distinct timestamps of finished orders and deliveries, to the second."""

from pyspark.sql import DataFrame

from larder.decoding.documents import IS_FINISHED
from larder.functions.expressions import first_matching_label
from larder.functions.payloads import with_column_evaluated_once
from larder.functions.text import parse_timestamp
from larder.functions.times import (
    calendar_parts,
    truncate_to_second,
    is_outside_calendar,
)
from larder.operators.merge import insert_missing
from larder.star.tables import DIM_TIMESTAMPS
from larder.storage.warehouse import Warehouse


def _validate_timestamps(timestamps: DataFrame) -> DataFrame:
    problem_expr = first_matching_label({"year_range": is_outside_calendar("ts")})
    return timestamps.where("ts IS NOT NULL").selectExpr(
        "load_seq", "ts", f"{problem_expr} AS problem"
    )


def order_times(order_docs: DataFrame) -> DataFrame:
    """Return the order timestamps of finished orders, with any validation error in ``problem``."""
    return _validate_timestamps(
        order_docs.where(IS_FINISHED).selectExpr("load_seq", "order_date AS ts")
    )


def delivery_times(delivery_records: DataFrame) -> DataFrame:
    """Return all parseable delivery timestamps, with any validation error in ``problem``."""
    return _validate_timestamps(
        with_column_evaluated_once(
            delivery_records, "ts", parse_timestamp("delivery_ts")
        )
    )


def merge_times(warehouse: Warehouse, timestamps: DataFrame) -> None:
    """Truncate valid timestamps to the second and insert those missing from the dimension."""
    truncated_df = timestamps.selectExpr(f"{truncate_to_second('ts')} AS ts").distinct()
    insert_missing(
        warehouse.table(DIM_TIMESTAMPS),
        truncated_df.selectExpr("ts", *calendar_parts("ts")),
    )
