"""Order-level predictions from features available when the order is placed."""

from datetime import date
from math import log

from pyspark.sql import DataFrame

from larder.decoding.documents import CANCELLED
from larder.functions.expressions import literal
from larder.learning.effects import PROBABILITY, huber_loss, fit_effects, logistic_loss
from larder.storage.scratch import materialize

_TIME_FEATURES = ("hour(order_ts) AS hour", "dayofweek(order_ts) AS weekday")

_DELIVERY_PENALTIES = {"hour": 10, "weekday": 10, "restaurant_id": 1, "courier_id": 3}
_CANCELLATION_PENALTIES = {"hour": 20, "restaurant_id": 4, "user_id": 6}


def predict_delivery_durations(
    delivered_orders_df: DataFrame, train_cutoff: date
) -> DataFrame:
    """Train on deliveries before the cutoff and return actual and predicted seconds for the rest."""
    features_df = materialize(
        delivered_orders_df.where("seconds_taken >= 0").selectExpr(
            "delivery_id",
            "seconds_taken",
            "restaurant_id",
            "courier_id",
            *_TIME_FEATURES,
            f"delivery_ts < {literal(train_cutoff)} AS is_past",
        )
    )
    train_df = features_df.where("is_past")
    q1, median, q3 = train_df.approxQuantile(
        "seconds_taken", [0.25, 0.5, 0.75], 0.001
    ) or (0, 0, 0)
    loss = huber_loss("seconds_taken", q3 - q1)
    model = fit_effects(train_df, median, loss, _DELIVERY_PENALTIES)
    return model.score(features_df.where("NOT is_past")).selectExpr(
        "delivery_id",
        "seconds_taken AS actual_seconds",
        "greatest(score, 0) AS predicted_seconds",
    )


def predict_cancellation_risks(orders_df: DataFrame, train_cutoff: date) -> DataFrame:
    """Train on orders before the cutoff and return the outcome and predicted risk for the rest."""
    features_df = materialize(
        orders_df.selectExpr(
            "order_key",
            f"order_status = '{CANCELLED}' AS cancelled",
            "restaurant_id",
            "user_id",
            *_TIME_FEATURES,
            f"order_ts < {literal(train_cutoff)} AS is_past",
        )
    )
    train_df = features_df.where("is_past")
    num_cancelled, num_closed = train_df.selectExpr(
        "count_if(cancelled)", "count_if(NOT cancelled)"
    ).first()
    intercept = log((num_cancelled + 1) / (num_closed + 1))
    model = fit_effects(
        train_df, intercept, logistic_loss("cancelled"), _CANCELLATION_PENALTIES
    )
    return model.score(features_df.where("NOT is_past")).selectExpr(
        "order_key", "cancelled", f"{PROBABILITY} AS probability"
    )
