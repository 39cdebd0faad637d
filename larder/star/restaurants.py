"""The restaurant dimension: the original name is kept, and the first update sets ``active_to``.

This gives settlements one name per restaurant. See ``larder.history`` for the full name history.
"""

from pyspark.sql import DataFrame

from larder.functions.expressions import first_matching_label, alias_expressions
from larder.functions.times import OPEN_END_TS, truncate_to_second
from larder.operators.joins import lookup
from larder.operators.merge import upsert
from larder.operators.versions import first_per_key
from larder.star.tables import DIM_RESTAURANTS
from larder.storage.warehouse import Warehouse


def restaurant_versions(restaurant_docs: DataFrame) -> DataFrame:
    """Return restaurant versions, with any validation error in ``problem``."""
    return restaurant_docs.selectExpr(
        "_id AS restaurant_id",
        "name AS restaurant_name",
        "load_seq",
        f"{truncate_to_second('update_ts')} AS changed_at",
        f"{first_matching_label({'name_null': 'name IS NULL'})} AS problem",
    )


def get_first_versions(versions: DataFrame) -> DataFrame:
    """Return the first version of each restaurant in arrival order."""
    return first_per_key(versions, ["restaurant_id"], ["load_seq"])


def build_restaurant_rows(versions: DataFrame) -> DataFrame:
    """Build one dimension row per restaurant from its first version.

    The row is end-dated by the first version to arrive with a later timestamp.
    """
    first_versions = get_first_versions(versions).selectExpr(
        "restaurant_id",
        "restaurant_name",
        "changed_at AS active_from",
        "load_seq AS opening_load_seq",
    )
    joined_df = lookup(
        versions.drop("restaurant_name"), first_versions, ["restaurant_id"], "inner"
    )
    update_seq_expr = "if(changed_at > active_from, load_seq, NULL)"
    return joined_df.groupBy(*first_versions.columns).agg(
        *alias_expressions(
            active_to=f"coalesce(min_by(changed_at, {update_seq_expr}), {OPEN_END_TS})",
            closing_load_seq=f"min({update_seq_expr})",
        )
    )


def _reconstruct_source_versions(dimension_df: DataFrame) -> DataFrame:
    """Unpivot each dimension row into its opening version and its closing version, if any."""
    return dimension_df.selectExpr(
        "restaurant_id",
        "restaurant_name",
        "stack(2, opening_load_seq, active_from, closing_load_seq, active_to)"
        " AS (load_seq, changed_at)",
    ).where("load_seq IS NOT NULL")


def merge_restaurants(warehouse: Warehouse, versions: DataFrame) -> None:
    """Merge valid versions: insert new restaurants and end-date the open rows of updated ones."""
    table = warehouse.table(DIM_RESTAURANTS)
    existing_versions = _reconstruct_source_versions(table.read_near(versions))
    upsert(table, build_restaurant_rows(versions.unionByName(existing_versions)))
