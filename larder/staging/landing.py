"""Ingest every source record version into staging, and read staged tables back as sources."""

from pyspark.sql import DataFrame, SparkSession

from larder.operators.batching import filter_after_cursor
from larder.operators.joins import union_all
from larder.operators.repeats import deduplicate_by_key
from larder.sources.catalog import Sources, get_sequence_column
from larder.staging.tables import STAGED_TABLES, LOG_TABLES
from larder.storage.cursors import CURSORS
from larder.storage.files import Folder
from larder.storage.scratch import scratch_scope
from larder.storage.table import Table
from larder.storage.warehouse import LoadedWarehouse, Warehouse


def filter_new_rows(df: DataFrame, cursor: int | None, *tables: Table) -> DataFrame:
    """Deduplicate ``df`` by id and drop ids that already exist in any of ``tables``.

    All input ids must be past ``cursor``. Only a run interrupted before saving its cursor can have
    stored such ids, so the check reads just the existing rows past the cursor, normally none.
    For file-based input, only duplicates are shuffled; any other source is read once.
    """
    (id_column,) = tables[0].spec.key
    existing = filter_after_cursor(
        union_all(table.read() for table in tables), id_column, cursor
    )

    def drop_duplicate_ids(records: DataFrame) -> DataFrame:
        return records.dropDuplicates([id_column])

    deduplicated = (
        deduplicate_by_key(df, [id_column], drop_duplicate_ids)
        if df.inputFiles()
        else drop_duplicate_ids(df)
    )
    return (
        deduplicated
        if existing.isEmpty()
        else deduplicated.join(existing, id_column, "left_anti")
    )


@scratch_scope()
def append_once(table: Table, df: DataFrame, cursor: int | None) -> int:
    """Idempotently append rows that are past an id cursor, skipping duplicate ids."""
    return table.append(filter_new_rows(df, cursor, table))


def land_versions(warehouse: Warehouse, sources: Sources, source: str) -> None:
    """Append a source's new rows, unchanged, to its staging log."""
    spec = LOG_TABLES[source]
    increment = warehouse.cursors.increment(
        spec.name, sources.read(source), get_sequence_column(source)
    )
    if not increment.is_empty:
        append_once(warehouse.table(spec), increment.rows, increment.after)
        increment.commit()


def read_staged_sources(warehouse: Warehouse) -> Sources:
    """Return sources backed by the warehouse's staging tables."""
    return Sources(lambda name: warehouse.read(STAGED_TABLES[name]))


def is_warehouse(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` contains a loaded warehouse rather than source tables."""
    return Folder(spark, path).has(CURSORS)


def open_sources(spark: SparkSession, path: str) -> Sources:
    """Open the source tables at ``path``, or their staged copies if it is a warehouse."""
    if is_warehouse(spark, path):
        return read_staged_sources(LoadedWarehouse(spark, path))
    return Sources.from_folder(spark, path)
