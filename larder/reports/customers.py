"""Customer reports: cohort retention and linked accounts."""

from pyspark.sql import DataFrame

from larder.functions.expressions import alias_expressions
from larder.functions.money import total
from larder.functions.times import truncate_to_month
from larder.operators.components import connected_components
from larder.operators.joins import lookup
from larder.star.views import IS_CLOSED


def build_cohorts(order_totals: DataFrame) -> DataFrame:
    """Compute monthly retention, orders and revenue by cohort (month of first closed order)."""
    user_months = (
        order_totals.where(IS_CLOSED)
        .groupBy("user_id", *alias_expressions(month=truncate_to_month("order_ts")))
        .agg(*alias_expressions(orders="count(*)", spent="sum(total_sum)"))
        .selectExpr("*", "min(month) OVER (PARTITION BY user_id) AS cohort_month")
    )
    months_since = alias_expressions(
        months_since="int(months_between(month, cohort_month))"
    )
    activity = user_months.groupBy("cohort_month", *months_since).agg(
        *alias_expressions(
            active_users="count(*)", orders_count="sum(orders)", revenue=total("spent")
        )
    )
    cohort_size = "max(active_users) OVER (PARTITION BY cohort_month)"
    return activity.selectExpr(
        "cohort_month",
        "months_since",
        f"{cohort_size} AS cohort_size",
        "active_users",
        "orders_count",
        "revenue",
        f"active_users / {cohort_size} AS retention",
    )


def group_linked_accounts(user_docs: DataFrame) -> DataFrame:
    """Assign each account to its connected component in the graph of shared logins.

    Accounts sharing a login are linked only to that login's minimum user id, so the edge count
    stays linear even for a widely shared placeholder login.
    """
    user_logins = user_docs.selectExpr("_id AS user_id", "login")
    representatives = (
        user_logins.where("login IS NOT NULL")
        .groupBy("login")
        .agg(*alias_expressions(anchor="min(user_id)"))
    )
    components = connected_components(
        lookup(user_logins, representatives, ["login"], "inner"), "user_id", "anchor"
    )
    login_counts = user_logins.selectExpr("user_id", "0 AS logins").union(
        representatives.selectExpr("anchor", "1")
    )
    members = (
        login_counts.groupBy("user_id")
        .agg(*alias_expressions(logins="sum(logins)"))
        .join(components.toDF("user_id", "least"), "user_id", "left")
        .selectExpr("user_id", "coalesce(least, user_id) AS group_id", "logins")
    )
    groups = members.groupBy("group_id").agg(
        *alias_expressions(accounts="count(*)", logins="sum(logins)")
    )
    return lookup(members.drop("logins"), groups, ["group_id"])
