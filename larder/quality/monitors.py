"""Monitors for source freshness, late-arriving events and payload schema drift."""

from pyspark.sql import DataFrame

from larder.functions.canonical import with_canonical
from larder.functions.expressions import alias_expressions
from larder.functions.payloads import blank_json_values
from larder.functions.times import seconds_between
from larder.operators.joins import lookup, union_all
from larder.operators.ordered import preceding_max, order_within_key, running_max
from larder.operators.parallelism import repartition_if_small
from larder.sources.catalog import DOCUMENT_SOURCES, Sources

_DAY_SECONDS = 24 * 60 * 60

_JSON_TYPES = {
    "STRING": "string",
    "BOOLEAN": "boolean",
    "VOID": "null",
    "ARRAY": "array",
    "OBJECT": "object",
}


def find_late_events(outbox: DataFrame, horizon_days: int) -> DataFrame:
    """Return events dated at least ``horizon_days`` before their earliest possible insert time."""
    events = order_within_key(
        outbox.selectExpr("id", "event_type", "event_ts").distinct(), [], ["id"]
    )
    days_late = f"int({seconds_between('event_ts', 'arrived_ts')} div {_DAY_SECONDS}) AS days_late"
    arrivals = events.annotate(arrived_ts=running_max("event_ts")).rows
    return arrivals.selectExpr("*", days_late).where(f"days_late >= {horizon_days:d}")


def compute_daily_freshness(sources: Sources) -> DataFrame:
    """Compute freshness metrics per collection and day.

    Reports the maximum lag and the counts of versions, duplicates and versions behind the cursor.
    """
    arrivals = union_all(
        sources.read(name).selectExpr(
            f"'{name}' AS source", "fetched_at", "update_ts", "load_seq"
        )
        for name in DOCUMENT_SOURCES
    )
    polls = arrivals.groupBy("source", "fetched_at").agg(
        *alias_expressions(newest="max(update_ts)")
    )
    cursors = order_within_key(polls, ["source"], ["fetched_at"]).annotate(
        cursor=preceding_max("newest")
    )
    versions = arrivals.groupBy(*arrivals.columns).agg(
        *alias_expressions(copies="count(*)")
    )
    return (
        lookup(versions, cursors.rows, ["source", "fetched_at"])
        .groupBy("source", *alias_expressions(fetch_date="CAST(fetched_at AS date)"))
        .agg(
            *alias_expressions(
                versions="count(*)",
                repeats="sum(copies - 1)",
                max_lag_seconds=f"max({seconds_between('update_ts', 'fetched_at')})",
                behind_cursor="count_if(update_ts <= cursor)",
            )
        )
    )


def _json_entries_expr(variant: str) -> str:
    """Build SQL for a JSON object's key-value entries; non-objects yield an empty array."""
    return (
        f"coalesce(map_entries(try_cast({variant} AS map<string, variant>)), array())"
    )


def _typed_field_expr(name: str, variant: str) -> str:
    """Build SQL for a struct of a field's name and the JSON type of its value."""
    spark_type = f"regexp_extract(schema_of_variant({variant}), '^([A-Z]+)')"
    cases = " ".join(
        f"WHEN '{spark_name}' THEN '{json_name}'"
        for spark_name, json_name in _JSON_TYPES.items()
    )
    return f"struct({name} AS field, CASE {spark_type} {cases} ELSE 'number' END AS json_type)"


def _json_schema_expr(variant: str) -> str:
    """Build SQL for a JSON object's distinct fields and types; non-objects yield an empty array."""
    items = "try_cast(top.value AS array<variant>)"
    nested_field = _typed_field_expr("concat(top.key, '.', sub.key)", "sub.value")
    item_fields = f"transform({items}, item -> transform({_json_entries_expr('item')}, sub -> {nested_field}))"
    fields = f"array({_typed_field_expr('top.key', 'top.value')}) || coalesce(flatten({item_fields}), array())"
    return f"array_distinct(flatten(transform({_json_entries_expr(variant)}, top -> {fields})))"


def profile_payload_fields(outbox: DataFrame) -> DataFrame:
    """Return the event count and first and last timestamps per event type, field and JSON type.

    Covers top-level keys and the keys of objects directly inside a top-level array. Blanking the
    values reduces nearly all payloads to a few distinct templates, so only those are parsed.
    """
    payload_templates = (
        repartition_if_small(outbox)
        .selectExpr(
            "id",
            "event_type",
            "event_ts",
            f"{blank_json_values('event_value')} AS skeleton",
        )
        .distinct()
        .groupBy("event_type", "skeleton")
        .agg(
            *alias_expressions(
                events="count(*)", first_ts="min(event_ts)", last_ts="max(event_ts)"
            )
        )
    )
    return (
        with_canonical(payload_templates, "skeleton", "canonical", depth=3)
        .selectExpr("*", f"inline({_json_schema_expr('try_parse_json(canonical)')})")
        .groupBy("event_type", "field", "json_type")
        .agg(
            *alias_expressions(
                event_count="sum(events)",
                first_ts="min(first_ts)",
                last_ts="max(last_ts)",
            )
        )
    )
