"""Machine learning jobs. ``source_dir`` may hold source tables or a loaded warehouse."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from larder.defaults import AS_OF, FORECAST_MONTH, TRAIN_CUTOFF
from larder.functions.expressions import literal
from larder.learning.anomalies import score_payouts
from larder.learning.forecast import (
    SHARE_HALF_LIFE,
    VOLUME_HALF_LIFE,
    forecast_daily_orders,
)
from larder.learning.predictions import (
    predict_cancellation_risks,
    predict_delivery_durations,
)
from larder.learning.recommendations import MAX_PASSES, recommend_untried_restaurants
from larder.learning.segments import MAX_ITERATIONS, build_rfm_profiles, assign_segments
from larder.marts.ledger import build_monthly_ledger
from larder.marts.payouts import union_payouts
from larder.marts.settlement import build_settlement
from larder.star.views import open_star


def predict_delivery_time(
    spark: SparkSession, source_dir: str, learn_before: date = TRAIN_CUTOFF
) -> DataFrame:
    """Predict each post-cutoff delivery's duration from its order time, restaurant and courier."""
    return predict_delivery_durations(
        open_star(spark, source_dir).delivered_orders(), learn_before
    )


def predict_order_cancellation(
    spark: SparkSession, source_dir: str, learn_before: date = TRAIN_CUTOFF
) -> DataFrame:
    """Predict each post-cutoff order's cancellation risk from its hour, restaurant and user."""
    return predict_cancellation_risks(
        open_star(spark, source_dir).orders(), learn_before
    )


def forecast_restaurant_orders(
    spark: SparkSession,
    source_dir: str,
    month: date = FORECAST_MONTH,
    volume_half_life: float = VOLUME_HALF_LIFE,
    share_half_life: float = SHARE_HALF_LIFE,
) -> DataFrame:
    """Forecast each restaurant's daily closed orders for a month, to plan couriers and payouts."""
    orders_df = open_star(spark, source_dir).closed_orders()
    return forecast_daily_orders(orders_df, month, volume_half_life, share_half_life)


def recommend_restaurants(
    spark: SparkSession,
    source_dir: str,
    learn_before: date = TRAIN_CUTOFF,
    places: int = 5,
    max_passes: int = MAX_PASSES,
) -> DataFrame:
    """Recommend to every customer the untried restaurants that similar customers order from."""
    orders_df = open_star(spark, source_dir).closed_orders()
    history_df = orders_df.where(f"order_ts < {literal(learn_before)}")
    return recommend_untried_restaurants(history_df, places, max_passes)


def segment_customers(
    spark: SparkSession,
    source_dir: str,
    as_of: datetime = AS_OF,
    segments: int = 5,
    max_steps: int = MAX_ITERATIONS,
) -> DataFrame:
    """Cluster customers by recency, frequency and monetary value (RFM)."""
    profiles_df = build_rfm_profiles(open_star(spark, source_dir).order_totals(), as_of)
    return assign_segments(profiles_df, segments, max_steps)


def detect_payout_anomalies(
    spark: SparkSession, source_dir: str, threshold: float = 3.5
) -> DataFrame:
    """Score every restaurant and courier payout, and flag anomalies before payment."""
    star = open_star(spark, source_dir)
    return score_payouts(
        union_payouts(build_settlement(star), build_monthly_ledger(star)), threshold
    )
