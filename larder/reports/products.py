"""Product reports: best-seller rankings and market basket analysis."""

from pyspark.sql import DataFrame

from larder.functions.expressions import alias_expressions
from larder.functions.money import total
from larder.functions.times import truncate_to_month
from larder.operators.joins import lookup
from larder.operators.pairs import find_frequent_pairs
from larder.star.views import IS_CLOSED
from larder.storage.scratch import materialize


def rank_best_sellers(
    order_lines: DataFrame, products: DataFrame, top_n: int
) -> DataFrame:
    """Return each restaurant's top products per month by revenue, with their revenue share.

    Each task keeps only its top rows before the ranking shuffle, and monthly totals are aggregated
    separately, so a restaurant's full product list is never sorted in a single partition.
    """
    group_keys = ("restaurant_id", "sales_month")
    monthly_sales = materialize(
        order_lines.where(IS_CLOSED)
        .groupBy(
            "restaurant_id",
            *alias_expressions(sales_month=truncate_to_month("order_ts")),
            "product_id",
        )
        .agg(*alias_expressions(units="sum(count)", revenue=total("total_sum")))
    )
    rank_expr = f"row_number() OVER (PARTITION BY {', '.join(group_keys)} ORDER BY revenue DESC, product_id)"
    best_sellers = monthly_sales.selectExpr("*", f"{rank_expr} AS place").where(
        f"place <= {top_n:d}"
    )
    best_sellers = best_sellers.join(
        monthly_sales.groupBy(*group_keys).agg(
            *alias_expressions(takings="sum(revenue)")
        ),
        list(group_keys),
    )
    return lookup(best_sellers, products, ["product_id"]).selectExpr(
        *group_keys,
        "place",
        "product_id",
        "product_name",
        "units",
        "revenue",
        "try_divide(double(revenue), double(takings)) AS revenue_share",
    )


def find_product_pairs(order_lines: DataFrame, min_baskets: int) -> DataFrame:
    """Find product pairs that occur in at least ``min_baskets`` closed orders, with their lift."""
    basket_items = materialize(
        order_lines.where(IS_CLOSED).selectExpr(
            "order_key AS basket", "product_id AS item"
        )
    )
    basket_count = basket_items.select("basket").distinct().count()
    return find_frequent_pairs(basket_items, min_baskets).selectExpr(
        "item_a AS product_a",
        "item_b AS product_b",
        "shared AS baskets_both",
        "baskets_a",
        "baskets_b",
        f"double(shared) * {basket_count} / (double(baskets_a) * baskets_b) AS lift",
    )
