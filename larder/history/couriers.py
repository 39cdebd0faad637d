"""Detect couriers added, removed or renamed between the courier service's full snapshots."""

from pyspark.sql import DataFrame

from larder.functions.expressions import first_matching_label
from larder.operators.intervals import diff_snapshots
from larder.operators.joins import lookup
from larder.operators.ordered import lead_value, order_within_key
from larder.star.couriers import checked_couriers

_CHANGE_CONDITIONS = {
    "added": "old_value IS NULL",
    "removed": "new_value IS NULL",
    "renamed": "true",
}


def diff_courier_snapshots(courier_records: DataFrame) -> DataFrame:
    """Return one row per courier change between consecutive snapshots."""
    snapshots = order_within_key(
        courier_records.select("fetched_at").distinct(), [], ["fetched_at"]
    )
    snapshot_intervals = snapshots.annotate(next_at=lead_value("fetched_at")).rows
    valid_couriers = checked_couriers(courier_records).where("problem IS NULL")
    entries = lookup(
        valid_couriers, snapshot_intervals, ["fetched_at"]
    ).withColumnRenamed("fetched_at", "taken_at")
    return diff_snapshots(
        entries, ["courier_id"], "courier_name", "load_seq"
    ).selectExpr(
        "courier_id",
        "changed_at AS fetched_at",
        f"{first_matching_label(_CHANGE_CONDITIONS)} AS change",
        "old_value AS old_name",
        "new_value AS new_name",
    )
