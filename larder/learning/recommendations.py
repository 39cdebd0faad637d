"""Restaurant recommendations from communities of customers with similar tastes and locations.

Communities are detected by label propagation on the customer-restaurant graph, with a modularity
penalty that stops one label from dominating (Barber and Clark, 2009). A restaurant's score for a
customer is its number of customers in their community, plus its share of all customers. Every step
is linear in the order history; customers are never cross joined with restaurants.
"""

import logging

from pyspark.sql import DataFrame

from larder.functions.expressions import alias_expressions
from larder.operators.joins import lookup
from larder.operators.ordered import order_within_key, running_count
from larder.storage.scratch import materialize

log = logging.getLogger(__name__)

MAX_PASSES = 10

# Label propagation has converged once a pass reassigns at most this fraction of the customers.
_CONVERGENCE_TOLERANCE = 0.02
_RESOLUTION = 3
_OPPOSITE_SIDE = {"user": "restaurant", "restaurant": "user"}


def _count_interactions(orders_df: DataFrame) -> DataFrame:
    """Count orders per customer-restaurant pair, and add the customer and restaurant totals."""
    pairs_df = orders_df.groupBy("user_id", "restaurant_id").agg(
        *alias_expressions(orders="count(*)")
    )
    interactions_df = pairs_df
    for side in _OPPOSITE_SIDE:
        totals_df = pairs_df.groupBy(f"{side}_id").agg(
            *alias_expressions(**{f"{side}_orders": "sum(orders)"})
        )
        interactions_df = lookup(interactions_df, totals_df, [f"{side}_id"])
    return materialize(interactions_df)


def _assign_communities(
    interactions_df: DataFrame, neighbours_df: DataFrame, side: str, total_orders: int
) -> DataFrame:
    """Assign each node on one side to the community with the highest weighted modularity gain."""
    volumes_df = neighbours_df.groupBy("community").agg(
        *alias_expressions(volume="sum(orders)")
    )
    edges_df = (
        lookup(
            interactions_df,
            neighbours_df.drop("orders"),
            [f"{_OPPOSITE_SIDE[side]}_id"],
        )
        .groupBy(f"{side}_id", f"{side}_orders", "community")
        .agg(*alias_expressions(orders="sum(orders)"))
    )
    expected_orders = f"{side}_orders * (volume / {total_orders})"
    gain = f"(orders - {_RESOLUTION} * {expected_orders}) * ln(1 + volume)"
    agg_exprs = alias_expressions(
        community=f"max_by(community, ({gain}, community))", orders="sum(orders)"
    )
    return materialize(
        lookup(edges_df, volumes_df, ["community"])
        .groupBy(f"{side}_id")
        .agg(*agg_exprs)
    )


def _detect_communities(interactions_df: DataFrame, max_passes: int) -> DataFrame:
    """Run label propagation and return each customer's ``community``, which is never 0."""
    total_orders = interactions_df.selectExpr("coalesce(sum(orders), 1)").first()[0]
    restaurants_df = interactions_df.groupBy("restaurant_id").agg(
        *alias_expressions(orders="sum(orders)")
    )
    restaurants_df = restaurants_df.selectExpr(
        "*", "xxhash64(restaurant_id) | 1 AS community"
    )
    users_df = _assign_communities(
        interactions_df, restaurants_df, "user", total_orders
    )
    for _ in range(max_passes - 1):
        previous_df = users_df.selectExpr("user_id", "community AS before")
        restaurants_df = _assign_communities(
            interactions_df, users_df, "restaurant", total_orders
        )
        users_df = _assign_communities(
            interactions_df, restaurants_df, "user", total_orders
        )
        change_rate_df = users_df.join(previous_df, "user_id").selectExpr(
            "avg(int(community <> before))"
        )
        if (change_rate_df.first()[0] or 0) <= _CONVERGENCE_TOLERANCE:
            break
    else:
        log.warning("communities hadn't settled after %d passes", max_passes)
    return users_df.drop("orders")


def _rank_restaurants(interactions_df: DataFrame, users_df: DataFrame) -> DataFrame:
    """Rank restaurants by score within each community, with the global ranking as community 0."""
    reach_df = interactions_df.groupBy("restaurant_id").agg(
        *alias_expressions(reach=f"count(*) / {users_df.count() + 1}")
    )
    community_counts_df = (
        lookup(interactions_df, users_df, ["user_id"])
        .groupBy("community", "restaurant_id")
        .count()
    )
    scores_df = lookup(community_counts_df, reach_df, ["restaurant_id"]).selectExpr(
        "community", "restaurant_id", "count + reach AS score"
    )
    scores_df = scores_df.union(reach_df.selectExpr("0L", "restaurant_id", "reach"))
    ordered = order_within_key(
        scores_df.selectExpr("*", "-score AS worse"),
        ["community"],
        ["worse", "restaurant_id"],
    )
    return ordered.annotate(rank=running_count()).rows.drop("worse")


def recommend_untried_restaurants(
    history_df: DataFrame, top_k: int, max_passes: int = MAX_PASSES
) -> DataFrame:
    """Return the ``top_k`` highest-scoring untried restaurants for each customer in the history.

    The result is exact: for a customer who has tried n restaurants, these are always within the
    top n + ``top_k`` of their community's ranking or of the global ranking.
    """
    interactions_df = _count_interactions(history_df)
    users_df = _detect_communities(interactions_df, max_passes)
    tried = order_within_key(
        interactions_df.select("user_id", "restaurant_id"),
        ["user_id"],
        ["restaurant_id"],
    )
    # Each tried restaurant adds one candidate rank, which spreads a skewed user over many tasks.
    ranks_expr = f"sequence(if(n = 1, 1, n + {top_k:d}), n + {top_k:d})"
    candidate_ranks_df = (
        lookup(tried.annotate(n=running_count()).rows, users_df, ["user_id"])
        .selectExpr("user_id", "n", "explode(array(community, 0)) AS community")
        .selectExpr("user_id", "community", f"explode({ranks_expr}) AS rank")
    )
    untried_df = (
        lookup(
            candidate_ranks_df,
            _rank_restaurants(interactions_df, users_df),
            ["community", "rank"],
            "inner",
        )
        .groupBy("user_id", "restaurant_id")
        .agg(*alias_expressions(score="max(score)"))
        .join(interactions_df, ["user_id", "restaurant_id"], "left_anti")
    )
    row_number_expr = "row_number() OVER (PARTITION BY user_id ORDER BY score DESC, restaurant_id) AS place"
    ranked_df = untried_df.selectExpr(
        "user_id", row_number_expr, "restaurant_id", "score"
    )
    return ranked_df.where(f"place <= {top_k:d}")
