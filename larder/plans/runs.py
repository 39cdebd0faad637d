"""End-to-end warehouse pipeline: from sources through staging and the star schema to the marts."""

from datetime import date
from functools import partial

from larder.marts.ledger import PAYOUTS, update_payouts
from larder.marts.pay import CODED
from larder.marts.settlement import SETTLEMENT, update_settlement
from larder.session import run_in_parallel
from larder.sources.catalog import Sources
from larder.staging.bonus import stage_accounts, stage_ranks
from larder.staging.landing import land_versions, read_staged_sources
from larder.staging.tables import STAGED_TABLES, LOG_TABLES
from larder.star.integrity import verify_changes
from larder.star.layer import load_star
from larder.star.tables import STAR_TABLES, USER_ACCOUNTS
from larder.storage.warehouse import Warehouse

CORE_TABLES = (
    *STAGED_TABLES.values(),
    *STAR_TABLES,
    USER_ACCOUNTS,
    SETTLEMENT.table,
    PAYOUTS[CODED].table,
)


def create_tables(warehouse: Warehouse) -> None:
    """Create missing tables in all three layers and validate the schemas of existing ones."""
    run_in_parallel(
        warehouse.spark, *(warehouse.table(spec).create for spec in CORE_TABLES)
    )


def stage_sources(warehouse: Warehouse, sources: Sources) -> None:
    """Load new rows from every source into staging, regardless of their age."""
    run_in_parallel(
        warehouse.spark,
        *(partial(land_versions, warehouse, sources, source) for source in LOG_TABLES),
        lambda: stage_ranks(warehouse, sources.read("bonus_ranks"), start=None),
        lambda: stage_accounts(warehouse, sources.read("bonus_users"), start=None),
    )


def run_warehouse(warehouse: Warehouse, sources: Sources, as_of: date) -> None:
    """Incrementally load all three layers from the saved cursors.

    The run is safe to restart after a failure at any point. No payouts are written if the star
    schema violates a key constraint.
    """
    create_tables(warehouse)
    stage_sources(warehouse, sources)
    load_star(warehouse, read_staged_sources(warehouse))
    verify_changes(warehouse)
    run_in_parallel(
        warehouse.spark,
        lambda: update_settlement(warehouse),
        lambda: update_payouts(warehouse, as_of),
    )
