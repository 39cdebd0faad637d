"""Courier dimension: insert-only (SCD Type 0), so the first-seen name is retained."""

from pyspark.sql import DataFrame

from larder.decoding.deliveries import decode_couriers
from larder.functions.expressions import first_matching_label, alias_expressions
from larder.operators.merge import insert_missing
from larder.star.tables import DIM_COURIERS
from larder.storage.warehouse import Warehouse

_RULES = {
    "not_an_object": "NOT is_object",
    "id_null": "courier_id IS NULL",
    "name_null": "courier_name IS NULL",
}


def checked_couriers(courier_records: DataFrame) -> DataFrame:
    """Decode and validate courier records, with any rejection reason in ``problem``."""
    problem_expr = f"{first_matching_label(_RULES)} AS problem"
    return decode_couriers(courier_records).selectExpr(
        "* EXCEPT (is_object)", problem_expr
    )


def get_first_seen_names(records: DataFrame) -> DataFrame:
    """Return each courier's name from their earliest valid record."""
    return records.groupBy("courier_id").agg(
        *alias_expressions(courier_name="min_by(courier_name, load_seq)")
    )


def merge_couriers(warehouse: Warehouse, records: DataFrame) -> None:
    """Insert new couriers from valid records into the dimension."""
    insert_missing(warehouse.table(DIM_COURIERS), get_first_seen_names(records))
