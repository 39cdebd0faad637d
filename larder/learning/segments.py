"""Customer segmentation by recency, frequency and monetary value (RFM)."""

import logging
from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame

from larder.functions.expressions import literal, alias_expressions
from larder.functions.money import total
from larder.star.views import IS_CLOSED
from larder.storage.scratch import materialize

log = logging.getLogger(__name__)

MAX_ITERATIONS = 100

_FEATURES = tuple(
    f"log1p(double({name}))" for name in ("recency_days", "orders_count", "revenue")
)
_SEED = 7


def build_rfm_profiles(order_totals_df: DataFrame, as_of: date) -> DataFrame:
    """Aggregate closed orders per customer into days since last order, order count and revenue."""
    recency = f"datediff(CAST({literal(as_of)} AS date), CAST(max(order_ts) AS date))"
    agg_exprs = alias_expressions(
        recency_days=f"greatest({recency}, 0)",
        orders_count="count(*)",
        revenue=total("total_sum"),
    )
    return order_totals_df.where(IS_CLOSED).groupBy("user_id").agg(*agg_exprs)


def assign_segments(
    profiles_df: DataFrame, num_segments: int, max_steps: int = MAX_ITERATIONS
) -> DataFrame:
    """Add a k-means ``segment`` from standardised log features, numbered by ascending revenue."""
    profiles_df = materialize(profiles_df)
    moments = profiles_df.selectExpr(
        *(f"(avg({x}), stddev_pop({x}))" for x in _FEATURES)
    ).first()
    if not any(stddev for _, stddev in moments):
        return profiles_df.selectExpr("*", "0 AS segment")
    scaled_features = ", ".join(
        f"({x} - double({mean})) / double({stddev})" if stddev else "double(0)"
        for x, (mean, stddev) in zip(_FEATURES, moments)
    )
    features_df = profiles_df.selectExpr("*", f"array({scaled_features}) AS point")
    features_df = features_df.withColumn("features", array_to_vector(features_df.point))
    model = KMeans(k=num_segments, seed=_SEED, maxIter=max_steps, tol=0.005).fit(
        features_df
    )
    if model.summary.numIter >= max_steps:
        log.warning("segments may not have settled after %d steps", max_steps)
    cluster_revenues = [
        (centre[-1], cluster) for cluster, centre in enumerate(model.clusterCenters())
    ]
    segment_ids = ", ".join(
        str(sorted(cluster_revenues).index(entry)) for entry in cluster_revenues
    )
    segment_expr = f"array({segment_ids})[prediction] AS segment"
    return model.transform(features_df).selectExpr(*profiles_df.columns, segment_expr)
