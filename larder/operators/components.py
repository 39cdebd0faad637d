"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
iterations is logarithmic in the length of a chain, and the edge count never grows.
"""

from pyspark.sql import DataFrame

from larder.functions.expressions import alias_expressions
from larder.operators.joins import lookup
from larder.storage.scratch import materialize


def _find_min_neighbours(edges: DataFrame, node_column: str) -> DataFrame:
    min_neighbours = edges.groupBy("high").agg(*alias_expressions(least="min(low)"))
    return min_neighbours.selectExpr(f"high AS {node_column}", "least")


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that node's minimum neighbour, if smaller."""
    return lookup(edges, _find_min_neighbours(edges, "low"), ["low"]).selectExpr(
        "high", "coalesce(least, low) AS low", "least IS NOT NULL AS moved"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other lower neighbours to its minimum neighbour."""
    return lookup(edges, _find_min_neighbours(edges, "high"), ["high"]).selectExpr(
        "if(low = least, high, low) AS high",
        "least AS low",
        "moved OR low <> least AS moved",
    )


def connected_components(input_edges: DataFrame, src: str, dst: str) -> DataFrame:
    """Map each linked ``node`` to its ``component``, identified by the component's minimum node.

    The minimum nodes themselves are omitted.
    """
    edges = materialize(
        input_edges.where(f"{src} <> {dst}")
        .selectExpr(f"greatest({src}, {dst}) AS high", f"least({src}, {dst}) AS low")
        .distinct()
    )
    while True:
        next_edges = _small_star(_large_star(edges.select("high", "low")))
        edges = materialize(
            next_edges.groupBy("high", "low").agg(
                *alias_expressions(moved="bool_or(moved)")
            )
        )
        if edges.where("moved").isEmpty():
            return edges.selectExpr("high AS node", "low AS component")
