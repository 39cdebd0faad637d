"""Jobs that run the whole warehouse, and jobs that plan and track incremental loads."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from larder.defaults import AS_OF, FIRST_RUN, PREVIOUS_RUN
from larder.functions.expressions import literal
from larder.marts.ledger import read_previous_month_payouts
from larder.marts.pay import CODED
from larder.marts.payouts import union_payouts
from larder.marts.settlement import read_settlement
from larder.operators.batching import get_high_water_mark, get_next_batch
from larder.operators.joins import union_all
from larder.plans import increments
from larder.plans.recovery import run_recovery_drill
from larder.plans.runs import run_warehouse
from larder.plans.upkeep import summarize_rejected_and_pending
from larder.session import run_in_parallel
from larder.sources.catalog import DOCUMENT_SOURCES, Sources
from larder.sources.cursor_table import saved_positions
from larder.staging.landing import open_sources
from larder.star.layer import load_star
from larder.storage.scratch import materialize
from larder.storage.warehouse import Warehouse

# Target number of documents per collection in one batch.
DOCUMENT_BATCH_SIZE = 10_000


def warehouse_end_to_end(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Load the three source systems through staging and the star schema into both payout marts.

    This is the job to schedule: it loads an existing warehouse incrementally. Returns the stored
    settlements and the previous month's courier payouts in a common schema.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    run_warehouse(warehouse, open_sources(spark, source_dir), as_of)
    return union_payouts(
        read_settlement(warehouse), read_previous_month_payouts(warehouse, as_of, CODED)
    )


def warehouse_restart(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    first_run: datetime = FIRST_RUN,
    previous_run: datetime = PREVIOUS_RUN,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Test recovery with three incremental runs, simulating a crash and restart in the second.

    Returns each table's row count after each run and its number of changed surrogate keys, which
    must be 0.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    sources = open_sources(spark, source_dir)
    return run_recovery_drill(warehouse, sources, first_run, previous_run, as_of)


def load_exceptions(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Update the star schema and count its rejected and pending rows by reason."""
    warehouse = Warehouse(spark, warehouse_dir)
    load_star(warehouse, open_sources(spark, source_dir))
    return summarize_rejected_and_pending(warehouse)


def advance_cursors(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Count the rows after each source's cursor, then advance the stored cursors past them.

    The first run starts from the source's ``workflow_cursors``, later runs from the stored copy.
    """
    sources = Sources.from_folder(spark, source_dir)
    stored_table = Warehouse(spark, warehouse_dir).table(increments.CURSOR_TABLE)
    cursor_table = (
        stored_table.read()
        if stored_table.has_rows()
        else sources.read("workflow_cursors")
    )
    cursor_updates = materialize(
        increments.compute_backlogs(sources, saved_positions(cursor_table))
    )
    stored_table.replace(increments.apply_cursor_updates(cursor_table, cursor_updates))
    return cursor_updates


def take_ordered_batch(
    spark: SparkSession, source_dir: str, batch_size: int = DOCUMENT_BATCH_SIZE
) -> DataFrame:
    """Return each collection's next batch: the oldest documents after its cursor.

    Versions with the same timestamp stay in one batch. If they were split, a timestamp cursor
    would skip the remainder.
    """
    sources = Sources.from_folder(spark, source_dir)
    cursors = saved_positions(sources.read("workflow_cursors"))

    def read_next_batch(source: str) -> DataFrame:
        versions = sources.read(source).selectExpr(
            f"'{source}' AS source", "load_seq", "_id AS object_id", "update_ts"
        )
        return get_next_batch(versions, "update_ts", cursors[source], batch_size)

    return union_all(
        run_in_parallel(
            spark, *(partial(read_next_batch, source) for source in DOCUMENT_SOURCES)
        )
    )


def backfill_batches(
    spark: SparkSession, source_dir: str, batch_size: int = DOCUMENT_BATCH_SIZE
) -> DataFrame:
    """Compute the cursor ranges for backfilling each collection's history in batches."""
    return increments.plan_backfill_batches(open_sources(spark, source_dir), batch_size)


def scan_staged_delta(
    spark: SparkSession, source_dir: str, previous_run: datetime = PREVIOUS_RUN
) -> DataFrame:
    """List the orders that became final, or changed while final, since a consumer's last read."""
    order_docs = open_sources(spark, source_dir).read("order_docs")
    consumed_docs = order_docs.where(f"fetched_at <= {literal(previous_run)}")
    return increments.get_orders_finished_since(
        order_docs, get_high_water_mark(consumed_docs, "load_seq")
    )
