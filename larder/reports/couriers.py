"""Courier reports: pay under both schemes, ratings, delivery times and shifts."""

from pyspark.sql import DataFrame

from larder.functions.expressions import alias_expressions
from larder.functions.money import MONEY, cast_to_total, total
from larder.functions.times import time_bucket
from larder.marts.ledger import RATE_SUM
from larder.marts.pay import CODED, DOCUMENTED
from larder.operators.joins import lookup
from larder.storage.scratch import materialize

LOW_RATING_THRESHOLD = 4
SHIFT_BREAK_SECONDS = 2 * 60 * 60


def compute_pay_per_delivery(deliveries: DataFrame) -> DataFrame:
    """Compute each delivery's pay under the coded and documented schemes."""
    return deliveries.selectExpr(
        "delivery_id",
        "courier_id",
        "delivery_month",
        "rate",
        "order_sum",
        "tip_sum",
        f"CAST({CODED.pay} AS {MONEY}) AS coded_pay",
        f"CAST({DOCUMENTED.pay} AS {MONEY}) AS documented_pay",
    )


def compute_pay_variance(deliveries: DataFrame) -> DataFrame:
    """Compare both schemes' rewards per courier and month, and count deliveries whose pay differs."""
    tips = "coalesce(sum(tip_sum), 0)"
    coded_reward = cast_to_total(CODED.reward("sum(coded_pay)", tips))
    documented_reward = cast_to_total(DOCUMENTED.reward("sum(documented_pay)", tips))
    by_courier_month = compute_pay_per_delivery(deliveries).groupBy(
        "courier_id", "delivery_month"
    )
    return by_courier_month.agg(
        *alias_expressions(
            deliveries="count(*)",
            coded_reward=coded_reward,
            documented_reward=documented_reward,
            difference=cast_to_total(f"{coded_reward} - {documented_reward}"),
            repriced_deliveries="count_if(coded_pay <> documented_pay)",
        )
    )


def build_scorecards(delivered_orders: DataFrame) -> DataFrame:
    """Compute each courier's monthly ratings, mean-rating rank and exact delivery-time percentiles.

    Percentiles come from a histogram of whole seconds and ranks from a histogram of mean ratings,
    which avoids sorting a fleet's deliveries or a month's couriers in a single task.
    """
    group_keys = ("courier_id", "delivery_month")
    seconds = alias_expressions(seconds="if(seconds_taken >= 0, seconds_taken, NULL)")
    histogram = delivered_orders.groupBy(*group_keys, *seconds).agg(
        *alias_expressions(
            n="count(*)", low=f"count_if(rate < {LOW_RATING_THRESHOLD})", stars=RATE_SUM
        )
    )
    window_sum_prefix = f"sum(if(seconds IS NULL, 0, n)) OVER (PARTITION BY {', '.join(group_keys)} ORDER BY seconds"
    cumulative = histogram.selectExpr(
        "*",
        f"{window_sum_prefix} ROWS UNBOUNDED PRECEDING) AS up_to",
        f"{window_sum_prefix} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS in_all",
    )
    scorecards = materialize(
        cumulative.groupBy(*group_keys).agg(
            *alias_expressions(
                deliveries="sum(n)",
                low_ratings="sum(low)",
                rate_avg=f"CAST(CAST(sum(stars) AS decimal(22,2)) / sum(n) AS {MONEY})",
                median_seconds="min(seconds) FILTER (WHERE 2 * up_to >= in_all)",
                p90_seconds="min(seconds) FILTER (WHERE 10 * up_to >= 9 * in_all)",
            )
        )
    )
    count_at_or_above = (
        "sum(tied) OVER (PARTITION BY delivery_month ORDER BY rate_avg DESC)"
    )
    ranks = (
        scorecards.groupBy("delivery_month", "rate_avg")
        .agg(*alias_expressions(tied="count(*)"))
        .selectExpr(
            "delivery_month",
            "rate_avg",
            f"{count_at_or_above} - tied + 1 AS rating_rank",
        )
    )
    return lookup(scorecards, ranks, ["delivery_month", "rate_avg"]).selectExpr(
        "* EXCEPT (median_seconds, p90_seconds)", "median_seconds", "p90_seconds"
    )


def sessionize_shifts(
    deliveries: DataFrame, max_gap_seconds: int = SHIFT_BREAK_SECONDS
) -> DataFrame:
    """Group each courier's deliveries into shifts, split at gaps over ``max_gap_seconds``.

    Deliveries are pre-aggregated into time buckets of that length, since a longer gap cannot occur
    within a bucket.
    """
    bucket = alias_expressions(slot=time_bucket("delivery_ts", max_gap_seconds))
    bucket_totals = deliveries.groupBy("courier_id", *bucket).agg(
        *alias_expressions(
            earliest="min(delivery_ts)",
            latest="max(delivery_ts)",
            n="count(*)",
            delivered="sum(order_sum)",
            tips="sum(tip_sum)",
        )
    )
    courier_window = "OVER (PARTITION BY courier_id ORDER BY slot)"
    is_new_shift = f"earliest - lag(latest) {courier_window} > INTERVAL {max_gap_seconds:d} SECONDS AS rested"
    sessionized = bucket_totals.selectExpr("*", is_new_shift).selectExpr(
        "*", f"count_if(rested) {courier_window} AS shift"
    )
    shift_totals = sessionized.groupBy("courier_id", "shift").agg(
        *alias_expressions(
            shift_start="min(earliest)",
            shift_end="max(latest)",
            deliveries="sum(n)",
            orders_total_sum=total("delivered"),
            tips_sum=total("tips"),
        )
    )
    return shift_totals.drop("shift")
