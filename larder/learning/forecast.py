"""Top-down forecast of daily orders per restaurant.

Most restaurants have too few orders to show weekly seasonality or a trend, but the platform has both.
So a forecast is the platform's recent volume on that weekday times the restaurant's recent share.
"""

from datetime import date

from pyspark.sql import DataFrame

from larder.functions.expressions import literal, alias_expressions
from larder.operators.joins import lookup
from larder.operators.ordered import order_within_key, running_sum
from larder.storage.scratch import materialize

# Half-lives, in days, of the exponential decay applied over the full history.
SHARE_HALF_LIFE = 60.0
VOLUME_HALF_LIFE = 14.0


def _estimate_weekday_volumes(platform_df: DataFrame, half_life: float) -> DataFrame:
    """Return the platform's weighted mean orders per weekday, over all weeks since its first order."""
    num_weeks = platform_df.selectExpr("coalesce(ceil(max(age) / 7), 1)").first()[0]
    decay = 0.5 ** (7 / half_life)
    total_weight = (1 - decay**num_weeks) / (1 - decay)
    return platform_df.groupBy(*alias_expressions(weekday="dayofweek(day)")).agg(
        *alias_expressions(
            volume=f"sum(orders * pow({decay}D, (age - 1) DIV 7)) / {total_weight}D"
        )
    )


def _estimate_restaurant_shares(
    history_df: DataFrame, platform_df: DataFrame, half_life: float
) -> DataFrame:
    """Return each restaurant's exponentially weighted share of all orders since its first order."""
    weighted_orders = f"orders * pow(0.5, age / {half_life}D)"
    exposure_df = (
        order_within_key(platform_df, [], ["age"])
        .annotate(possible=running_sum(weighted_orders))
        .rows
    )
    totals_df = history_df.groupBy("restaurant_id").agg(
        *alias_expressions(won=f"sum({weighted_orders})", age="max(age)")
    )
    return lookup(totals_df, exposure_df, ["age"]).selectExpr(
        "restaurant_id", "coalesce(try_divide(won, possible), 0) AS share"
    )


def forecast_daily_orders(
    closed_orders_df: DataFrame,
    month: date,
    volume_half_life: float = VOLUME_HALF_LIFE,
    share_half_life: float = SHARE_HALF_LIFE,
) -> DataFrame:
    """Return a month's daily forecast and actual orders per restaurant, trained on earlier days."""
    month_start = literal(month.replace(day=1))
    grouped = closed_orders_df.groupBy(
        "restaurant_id", *alias_expressions(day="CAST(order_ts AS date)")
    )
    counts_df = materialize(grouped.agg(*alias_expressions(orders="count(*)")))
    history_df = counts_df.selectExpr(
        "*", f"datediff({month_start}, day) AS age"
    ).where("age > 0")
    platform_df = history_df.groupBy("age", "day").agg(
        *alias_expressions(orders="sum(orders)")
    )
    horizon_df = (
        _estimate_restaurant_shares(history_df, platform_df, share_half_life)
        .selectExpr(
            "*", f"explode(sequence({month_start}, last_day({month_start}))) AS day"
        )
        .selectExpr("*", "dayofweek(day) AS weekday")
    )
    actuals_df = counts_df.where(f"day >= {month_start}")
    return (
        lookup(
            horizon_df,
            _estimate_weekday_volumes(platform_df, volume_half_life),
            ["weekday"],
        )
        .join(actuals_df, ["restaurant_id", "day"], "left")
        .selectExpr(
            "restaurant_id",
            "day AS forecast_date",
            "coalesce(orders, 0) AS actual_orders",
            "share * coalesce(volume, 0) AS forecast_orders",
        )
    )
