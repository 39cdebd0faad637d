"""Incremental load planning: source backlogs, cursor updates and unconsumed changes."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from larder.decoding.documents import IS_FINISHED
from larder.functions.expressions import literal, alias_expressions
from larder.operators.batch_ranges import compute_batch_ranges
from larder.operators.batching import Position, filter_after_cursor
from larder.operators.joins import union_all
from larder.sources.catalog import (
    DOCUMENT_SOURCES,
    SCHEMAS,
    Sources,
    get_sequence_column,
)
from larder.sources.cursor_table import WORKFLOWS
from larder.storage.cursors import LAST_ID, LAST_TIME, START_TIME
from larder.storage.table import TableSpec

CURSOR_TABLE = TableSpec(
    "staging/workflow_cursors", SCHEMAS["workflow_cursors"], ("workflow_key",)
)


def _compute_source_backlog(
    sources: Sources, source: str, cursor: Position
) -> DataFrame:
    workflow = WORKFLOWS[source]
    positions = sources.read(source).selectExpr(
        f"{get_sequence_column(source)} AS number", f"{workflow.position} AS position"
    )
    cursor_type = "id" if workflow.setting == LAST_ID else "ts"
    return filter_after_cursor(positions, "position", cursor).selectExpr(
        f"'{source}' AS workflow_key",
        f"{literal(cursor)} AS old_{cursor_type}",
        f"coalesce(max(position), {literal(cursor)}) AS new_{cursor_type}",
        "count(DISTINCT number) AS new_rows",
    )


def compute_backlogs(sources: Sources, cursors: Mapping[str, Position]) -> DataFrame:
    """Return each source's current cursor, new row count, and cursor after loading those rows."""
    backlogs = union_all(
        _compute_source_backlog(sources, source, cursor)
        for source, cursor in cursors.items()
    )
    return backlogs.selectExpr(
        "workflow_key", "old_id", "new_id", "old_ts", "new_ts", "new_rows"
    )


def apply_cursor_updates(
    cursor_table: DataFrame, cursor_updates: DataFrame
) -> DataFrame:
    """Return the cursor table with the new positions from ``compute_backlogs`` upserted.

    Other workflows and other settings are preserved.
    """
    cursor_key = f"if(new_id IS NULL, '{LAST_TIME}', '{LAST_ID}')"
    cursor_value = (
        "coalesce(CAST(new_id AS variant), CAST(CAST(new_ts AS string) AS variant))"
    )
    settings = "try_cast(try_parse_json(workflow_settings) AS map<string, variant>)"
    other_settings = f"map_filter({settings}, (key, value) -> key <> {cursor_key})"
    updated_settings = f"coalesce(map_concat({other_settings}, map({cursor_key}, {cursor_value})), map({cursor_key}, {cursor_value}))"
    return cursor_table.join(cursor_updates, "workflow_key", "full").selectExpr(
        "workflow_key",
        f"if(new_rows IS NULL, workflow_settings, to_json({updated_settings})) AS workflow_settings",
    )


def plan_backfill_batches(sources: Sources, batch_size: int) -> DataFrame:
    """Return the cursor range of each batch needed to backfill each collection's full history."""
    versions = union_all(
        filter_after_cursor(sources.read(source), "update_ts", START_TIME).selectExpr(
            f"'{source}' AS source", "update_ts AS position", "load_seq"
        )
        for source in DOCUMENT_SOURCES
    )
    counts = versions.groupBy("source", "position").agg(
        *alias_expressions(rows="count(DISTINCT load_seq)")
    )
    return compute_batch_ranges(counts, ["source"], batch_size).selectExpr(
        "source",
        "CAST(batch_number AS int) AS batch_number",
        f"coalesce(after, {literal(START_TIME)}) AS from_ts",
        "through AS to_ts",
        "rows AS versions",
    )


def get_orders_finished_since(order_docs: DataFrame, cursor: int | None) -> DataFrame:
    """Return orders whose latest version is finished and arrived after a ``load_seq`` cursor.

    Unlike a cursor on a row id, a cursor on the latest version's arrival also captures updates.
    """
    is_consumed = "false" if cursor is None else f"load_seq <= {literal(cursor)}"
    latest_orders = order_docs.groupBy("_id").agg(
        *alias_expressions(
            latest="max(struct(update_ts, load_seq, final_status))",
            seen_before=f"bool_or({is_consumed})",
        )
    )
    return latest_orders.selectExpr(
        "_id AS order_key",
        "latest.load_seq",
        "latest.final_status",
        "latest.update_ts",
        "seen_before",
    ).where(f"{IS_FINISHED} AND NOT {is_consumed}")
