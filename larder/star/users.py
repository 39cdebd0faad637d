"""The customer dimension: one row per login, showing its latest owner."""

from pyspark.sql import DataFrame

from larder.functions.expressions import (
    first_matching_label,
    alias_expressions,
    struct_of,
)
from larder.operators.merge import incoming_is_later, upsert
from larder.operators.versions import last_per_key
from larder.quality.rules import USER_RULES
from larder.star.parents import ParentLookup, resolve_parent_keys
from larder.star.tables import DIM_USERS, USER_ACCOUNTS
from larder.storage.warehouse import Warehouse

_VERSION_ORDER = ("update_ts", "load_seq")


def user_versions(user_docs: DataFrame) -> DataFrame:
    """Return account versions, with any validation error in ``problem``."""
    return user_docs.selectExpr(
        "_id AS user_id",
        "login AS user_login",
        "name AS user_name",
        *_VERSION_ORDER,
        f"{first_matching_label(USER_RULES)} AS problem",
    )


def get_latest_login_owners(versions: DataFrame) -> DataFrame:
    """Return each login's latest version, with its earliest ``load_seq`` as ``first_load_seq``."""
    version_struct = struct_of([*_VERSION_ORDER, "user_id", "user_name"])
    return (
        versions.groupBy("user_login")
        .agg(
            *alias_expressions(
                latest=f"max({version_struct})", first_load_seq="min(load_seq)"
            )
        )
        .selectExpr("user_login", "latest.*", "first_load_seq")
    )


def merge_users(warehouse: Warehouse, versions: DataFrame) -> None:
    """Upsert valid versions into the dimension, and map each account to its latest login."""
    is_newer = incoming_is_later(*_VERSION_ORDER)
    upsert(
        warehouse.table(DIM_USERS),
        get_latest_login_owners(versions),
        when=is_newer,
        keep=["first_load_seq"],
    )
    latest_logins = last_per_key(
        versions.drop("user_name"), ["user_id"], _VERSION_ORDER
    )
    accounts = resolve_parent_keys(
        warehouse, latest_logins, ParentLookup("user", DIM_USERS, "user_login")
    )
    upsert(warehouse.table(USER_ACCOUNTS), accounts, when=is_newer)
