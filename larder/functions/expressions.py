"""General-purpose helpers for building Spark SQL expression strings."""

from collections.abc import Iterable, Mapping
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import expr


def literal(value: int | date | datetime) -> str:
    """Format an integer, date or naive datetime as a SQL literal of the matching type."""
    if isinstance(value, datetime):
        return f"TIMESTAMP_NTZ '{value.isoformat(sep=' ')}'"
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    return f"{value:d}L"


def struct_of(columns: Iterable[str]) -> str:
    """Combine columns into a struct, which compares field by field."""
    return f"struct({', '.join(columns)})"


def first_matching_label(conditions: Mapping[str, str]) -> str:
    """Build a CASE expression for the label of the first true condition, or null if none match."""
    cases = " ".join(
        f"WHEN {condition} THEN '{label}'" for label, condition in conditions.items()
    )
    return f"CASE {cases} END"


def all_matching_labels(conditions: Mapping[str, str]) -> str:
    """Build an array expression with the labels of all true conditions."""
    labels = ", ".join(
        f"if({condition}, '{label}', NULL)" for label, condition in conditions.items()
    )
    return f"array_compact(array({labels}))"


def alias_expressions(**expressions: str) -> list[Column]:
    """Convert SQL expressions to aliased columns for use in ``agg``."""
    return [
        expr(f"{expression} AS `{name}`") for name, expression in expressions.items()
    ]
