"""Validate source data against the warehouse's row-level, unique and foreign key constraints."""

from functools import partial

from pyspark.sql import DataFrame

from larder.decoding.deliveries import decode_couriers
from larder.decoding.documents import flatten_orders, explode_menu_entries
from larder.decoding.payments import explode_payment_lines, valid_payments
from larder.functions.expressions import all_matching_labels, alias_expressions
from larder.operators.constraints import find_duplicate_keys, find_orphan_keys
from larder.operators.joins import union_all
from larder.quality import rules
from larder.session import run_in_parallel
from larder.sources.catalog import (
    DOCUMENT_SOURCES,
    SCHEMAS,
    Sources,
    get_sequence_column,
)
from larder.storage.scratch import materialize
from larder.storage.table import TableSpec
from larder.storage.warehouse import Warehouse

CHECKED_SOURCES = (*DOCUMENT_SOURCES, "bonus_ranks")


def passing_rows(source: str) -> TableSpec:
    """Return the table spec for a source's valid rows."""
    return TableSpec(
        f"quality/{source}_passing", SCHEMAS[source], (get_sequence_column(source),)
    )


def failing_rows(source: str) -> TableSpec:
    """Return the table spec for a source's invalid rows, with the ``rules`` each one violates."""
    columns = {**SCHEMAS[source], "rules": "array<string>"}
    return TableSpec(
        f"quality/{source}_failing", columns, (get_sequence_column(source),)
    )


def find_rule_violations(sources: Sources) -> DataFrame:
    """Return one row per rule violation.

    ``position`` is the menu entry's position, or 0 when the rule applies to the row itself.
    """
    restaurants = sources.read("restaurant_docs")
    checks = (
        ("user_docs", sources.read("user_docs"), "0", rules.USER_RULES),
        ("restaurant_docs", restaurants, "0", rules.RESTAURANT_RULES),
        (
            "restaurant_docs",
            explode_menu_entries(restaurants),
            "position",
            rules.MENU_ENTRY_RULES,
        ),
        (
            "order_docs",
            flatten_orders(sources.read("order_docs")),
            "0",
            rules.ORDER_RULES,
        ),
        ("bonus_ranks", sources.read("bonus_ranks"), "0", rules.RANK_RULES),
    )
    return union_all(
        df.where(" OR ".join(violation_conditions.values())).selectExpr(
            f"'{source}' AS source",
            f"{get_sequence_column(source)} AS row_id",
            f"{position} AS position",
            f"explode({all_matching_labels(violation_conditions)}) AS rule",
        )
        for source, df, position, violation_conditions in checks
    ).distinct()


def write_valid_and_invalid_rows(
    warehouse: Warehouse, sources: Sources, violations: DataFrame
) -> None:
    """Write each checked source's valid and invalid rows to separate tables."""
    writes = []
    for source in CHECKED_SOURCES:
        sequence_column = get_sequence_column(source)
        df = sources.read(source).dropDuplicates([sequence_column])
        source_violations = violations.where(f"source = '{source}'").withColumnRenamed(
            "row_id", sequence_column
        )
        failed_rules = source_violations.groupBy(sequence_column).agg(
            *alias_expressions(rules="sort_array(collect_set(rule))")
        )
        for spec, how in (
            (passing_rows(source), "left_anti"),
            (failing_rows(source), "inner"),
        ):
            writes.append(
                partial(
                    warehouse.table(spec).replace,
                    df.join(failed_rules, sequence_column, how),
                )
            )
    run_in_parallel(warehouse.spark, *writes)


def find_uniqueness_violations(sources: Sources) -> DataFrame:
    """Return one row per uniqueness rule and duplicate key value."""

    def select_distinct_pairs(
        df: DataFrame, key_column: str, entity_column: str
    ) -> DataFrame:
        return (
            df.selectExpr(f"{key_column} AS key_value", entity_column)
            .dropna()
            .distinct()
        )

    menus = explode_menu_entries(sources.read("restaurant_docs"))
    deliveries = sources.read("delivery_records")
    keys_by_rule = {
        "event_id": sources.read("bonus_outbox").selectExpr("id AS key_value"),
        "bonus_account": sources.read("bonus_users").selectExpr(
            "order_user_id AS key_value"
        ),
        "login": select_distinct_pairs(sources.read("user_docs"), "login", "_id"),
        "product": select_distinct_pairs(menus, "product_id", "restaurant_id"),
        "order_delivery": select_distinct_pairs(deliveries, "order_id", "delivery_id"),
    }
    return union_all(
        find_duplicate_keys(df, ["key_value"]).selectExpr(
            f"'{rule}' AS rule", "CAST(key_value AS string) AS key_value", "holders"
        )
        for rule, df in keys_by_rule.items()
    )


def find_foreign_key_violations(sources: Sources) -> DataFrame:
    """Return one row per relation and orphan key. Any parent version, valid or not, is a match."""
    users, restaurants, order_docs = map(sources.read, DOCUMENT_SOURCES)
    orders = flatten_orders(order_docs)
    deliveries = sources.read("delivery_records")
    couriers = decode_couriers(sources.read("courier_records")).selectExpr(
        "courier_id AS _id"
    )
    products = explode_menu_entries(restaurants).selectExpr("product_id AS _id")
    lines = explode_payment_lines(valid_payments(sources.read("bonus_outbox")))
    lines = materialize(
        lines.selectExpr("(event_id, position) AS line", "order_id", "product_id")
    )
    relations = {
        "order_restaurant": (orders, "load_seq", "restaurant_id", restaurants),
        "order_user": (orders, "load_seq", "user_id", users),
        "account_user": (sources.read("bonus_users"), "id", "order_user_id", users),
        "delivery_order": (deliveries, "load_seq", "order_id", order_docs),
        "delivery_courier": (deliveries, "load_seq", "courier_id", couriers),
        "line_order": (lines, "line", "order_id", order_docs),
        "line_product": (lines, "line", "product_id", products),
    }
    return union_all(
        find_orphan_keys(
            children.selectExpr(id_column, f"{foreign_key} AS missing_key"),
            parents.selectExpr("_id AS missing_key"),
            ["missing_key"],
        ).selectExpr(f"'{relation}' AS relation", "*")
        for relation, (children, id_column, foreign_key, parents) in relations.items()
    )
