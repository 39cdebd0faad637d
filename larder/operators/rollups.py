"""Subtotals by restaurant and month."""

from pyspark.sql import DataFrame

from larder.functions.expressions import alias_expressions

_GROUPING_LEVEL_EXPR = (
    "elt(int(grouping_id()) + 1, 'restaurant_month', 'restaurant', 'month', 'total')"
)


def aggregate_by_restaurant_and_month(
    rows: DataFrame, month: str, **aggregates: str
) -> DataFrame:
    """Aggregate per restaurant and month, per restaurant, per month and in total.

    ``level`` identifies the grouping set. Empty input returns no rows, not even a grand total.
    """
    cube = rows.cube("restaurant_id", month).agg(
        *alias_expressions(level=_GROUPING_LEVEL_EXPR, **aggregates)
    )
    return cube.selectExpr("level", "restaurant_id", month, *aggregates)
